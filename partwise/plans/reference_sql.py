"""Reference SQL for the jobs, written for DuckDB over the source tables as views.

Each constant states what one job returns, computed directly from the source
tables with DuckDB's own list, JSON and string functions, so that comparing
it with the Spark job checks the job's logic rather than repeating it.  The
tests register each Parquet table as a view under its own name.
"""

from __future__ import annotations

# Current attribute values: per (post, key) the row with the highest meta_id.
_CURRENT = """
cur AS (
  SELECT post_id, meta_key, arg_max_null(meta_value, meta_id) AS v
  FROM wp_postmeta
  WHERE meta_key IS NOT NULL AND meta_key <> '' AND NOT starts_with(meta_key, '_')
  GROUP BY post_id, meta_key
)"""


def _wide(post_type: str, keys: list[str], extra: str = "") -> str:
    cols = ",\n    ".join(f"max(CASE WHEN c.meta_key = '{k}' THEN c.v END) AS {k}" for k in keys)
    return f"""
  SELECT p.ID AS post_id{extra},
    {cols}
  FROM wp_posts p JOIN cur c ON c.post_id = p.ID
  WHERE p.post_type = '{post_type}'
  GROUP BY ALL"""


# Id lists in serialized order; non-integer elements are dropped.
def _ids(col: str) -> str:
    return f"""(CASE
    WHEN {col} IS NULL OR trim({col}) = '' THEN []::BIGINT[]
    WHEN starts_with(trim({col}), 'a:') THEN list_filter(list_transform(
        regexp_extract_all({col}, 'i:[0-9]+;(?:i:-?[0-9]+;|s:[0-9]+:"-?[0-9]+";)'),
        lambda e: TRY_CAST(regexp_replace(e, '^i:[0-9]+;(?:i:|s:[0-9]+:")(-?[0-9]+)"?;$', '\\1') AS BIGINT)),
        lambda x: x IS NOT NULL)
    ELSE list_filter(list_transform(string_split(trim(trim({col}), '[]'), ','),
        lambda x: TRY_CAST(trim(x) AS BIGINT)), lambda x: x IS NOT NULL)
  END)"""


def _label(x: str, edges: list[int]) -> str:
    parts = [f"WHEN {x} IS NULL OR isnan({x}) THEN NULL", f"WHEN {x} < {edges[0]} THEN '<{edges[0]}'"]
    for lo, hi in zip(edges, edges[1:]):
        parts.append(f"WHEN {x} < {hi} THEN '[{lo}-{hi})'")
    parts.append(f"ELSE '>={edges[-1]}'")
    return "(CASE " + " ".join(parts) + " END)"


def _exp_edges(n: int) -> list[int]:
    return [0] + [2 ** i for i in range(n)]


_PRICE_EDGES = ("1, 1.5, 2.5, 4, 6, 10, 15, 20, 30, 50, 65, 80, 100, 125, 150, 200, 250, 300, 350, "
                "400, 450, 500, 600, 700, 800, 900, 1000, 1100, 1200, 1300, 1400, 1500, 1600, 1700, "
                "1800, 1900, 2000")

_PARTS = f"""
parts_wide AS ({_wide('part', ['name', 'unit_price', 'quantity', 'coc', 'material',
                               'machining_process', 'cad_name', 'status', 'type'])}
),
parts AS (
  SELECT post_id, name,
    coalesce(TRY_CAST(trim(unit_price) AS DOUBLE), -1.0) AS unit_price,
    coalesce(CAST(trunc(TRY_CAST(trim(quantity) AS DOUBLE)) AS BIGINT), -1) AS quantity,
    CASE WHEN coc IS NULL OR coc = '' THEN 'None' ELSE coc END AS coc,
    material, machining_process, cad_name, status, type
  FROM parts_wide
),
parts_b AS (
  SELECT *,
    CAST(len(list_filter([{_PRICE_EDGES}], lambda e: e <= unit_price)) AS INTEGER) AS price_bucket,
    {_label('quantity', [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 100, 500])} AS quantity_bucket
  FROM parts
)"""

PART_TABLE_SQL = f"""
WITH {_CURRENT},{_PARTS}
SELECT post_id, name, unit_price, quantity, coc, material, machining_process, cad_name, status,
       type, price_bucket, quantity_bucket
FROM parts_b
"""

# Flat drawing rows computed from path lists and DuckDB's JSON functions.
_FLAT = """
f AS (
  SELECT path, body, string_split(path, '/') AS comps FROM drawing_files
),
f2 AS (
  SELECT *, list_position(list_transform(comps, lambda x: ends_with(x, 'Results')), true) AS ri FROM f
),
f3 AS (
  SELECT path, body,
    array_to_string(comps[1:ri], '/') AS rdir,
    CASE WHEN contains(comps[ri], '.pdf-Results')
         THEN comps[ri][1:strpos(comps[ri], '.pdf-Results') - 1] ELSE comps[ri] END AS name,
    comps[ri + 1:len(comps) - 1] AS dirs,
    comps[len(comps)] AS fname
  FROM f2 WHERE ri IS NOT NULL AND ri > 0
),
g AS (
  SELECT path, body, rdir, name, dirs[1] AS Page, dirs[2] AS Sheet, dirs[3] AS Canvas,
         dirs[4] AS Sectional, len(dirs) AS depth, fname,
         json_valid(body) AND json_type(body) = 'OBJECT' AS is_obj,
         json_valid(body) AND json_type(body) = 'ARRAY' AS is_arr
  FROM f3 WHERE len(dirs) >= 1
),
title AS (
  SELECT rdir, Page,
    json_extract_string(body, '$.material.material_category[0]') AS m1,
    json_extract_string(body, '$.material.material_category[1]') AS m2,
    json_extract_string(body, '$.material.material_category[2]') AS m3
  FROM g WHERE fname = 'TitleBlock.json' AND depth = 1 AND is_obj
),
dims AS (
  SELECT rdir, Page, Sheet, Canvas,
    TRY_CAST(json_extract_string(body, '$.enclosing_cuboid.depth') AS DOUBLE)
    * TRY_CAST(json_extract_string(body, '$.enclosing_cuboid.height') AS DOUBLE)
    * TRY_CAST(json_extract_string(body, '$.enclosing_cuboid.width') AS DOUBLE) AS vol
  FROM g WHERE fname = 'External_Dimensions.json' AND depth = 3 AND is_obj
),
pages AS (SELECT DISTINCT rdir, name, Page FROM g),
canvases AS (SELECT DISTINCT rdir, name, Page, Sheet, Canvas FROM g WHERE depth >= 3),
meas AS (
  SELECT g.rdir, g.name, g.Page, g.Sheet, g.Canvas, g.Sectional, i AS Item,
    json_extract(g.body, '$[' || i || ']') AS e
  FROM g, range(CAST(json_array_length(g.body) AS BIGINT)) t(i)
  WHERE g.fname = 'Measure.json' AND g.depth = 4 AND g.is_arr
),
flat AS (
  SELECT 'page' AS row_kind, p.name, p.rdir AS result_dir_full_path, p.Page, NULL AS Sheet,
    NULL AS Canvas, NULL AS Sectional, CAST(NULL AS INTEGER) AS Item,
    t.m1 AS material_category_level_1, t.m2 AS material_category_level_2,
    t.m3 AS material_category_level_3, CAST(NULL AS DOUBLE) AS enclosing_cuboid_volume,
    CAST(NULL AS DOUBLE) AS nominal_size, CAST(NULL AS DOUBLE) AS size_tolerance_deviation_lower,
    CAST(NULL AS DOUBLE) AS size_tolerance_deviation_upper, CAST(NULL AS DOUBLE) AS tolerance
  FROM pages p LEFT JOIN title t USING (rdir, Page)
  UNION ALL
  SELECT 'canvas', c.name, c.rdir, c.Page, c.Sheet, c.Canvas, NULL, NULL, t.m1, t.m2, t.m3, d.vol,
    NULL, NULL, NULL, NULL
  FROM canvases c LEFT JOIN title t USING (rdir, Page) LEFT JOIN dims d USING (rdir, Page, Sheet, Canvas)
  UNION ALL
  SELECT 'measure', m.name, m.rdir, m.Page, m.Sheet, m.Canvas, m.Sectional, CAST(m.Item AS INTEGER),
    t.m1, t.m2, t.m3, d.vol,
    TRY_CAST(json_extract_string(m.e, '$.label.size.nominal_size') AS DOUBLE),
    TRY_CAST(json_extract_string(m.e, '$.label.size_tolerance.deviation_lower') AS DOUBLE),
    TRY_CAST(json_extract_string(m.e, '$.label.size_tolerance.deviation_upper') AS DOUBLE),
    TRY_CAST(json_extract_string(m.e, '$.label.size_tolerance.deviation_upper') AS DOUBLE)
    - TRY_CAST(json_extract_string(m.e, '$.label.size_tolerance.deviation_lower') AS DOUBLE)
  FROM meas m LEFT JOIN title t USING (rdir, Page) LEFT JOIN dims d USING (rdir, Page, Sheet, Canvas)
)"""

FLAT_DRAWINGS_SQL = f"""
WITH {_FLAT}
SELECT * FROM flat
"""

_SUMMARY = """
summary AS (
  SELECT name, count(*) AS number_of_rows, count(DISTINCT Page) AS number_of_pages,
    count(nominal_size) AS number_of_nominal_sizes, avg(tolerance) AS average_tolerance,
    count(*) FILTER (WHERE tolerance >= 0.1) AS tolerance_01,
    count(*) FILTER (WHERE tolerance >= 0.01 AND tolerance < 0.1) AS tolerance_001,
    count(*) FILTER (WHERE tolerance < 0.01) AS tolerance_0001,
    '[' || array_to_string(list_sort(list_distinct(list(material_category_level_1))), ', ') || ']'
      AS material_category_level_1_set,
    '[' || array_to_string(list_sort(list_distinct(list(material_category_level_2))), ', ') || ']'
      AS material_category_level_2_set,
    '[' || array_to_string(list_sort(list_distinct(list(material_category_level_3))), ', ') || ']'
      AS material_category_level_3_set,
    list_sort(list_distinct(list(enclosing_cuboid_volume))) AS enclosing_cuboid_volumes_set
  FROM flat GROUP BY name
)"""

DRAWING_SUMMARY_SQL = f"""
WITH {_FLAT},{_SUMMARY}
SELECT * FROM summary
"""

# Part features by a literal starts_with join (the definition, not a rewrite of it).
_FEATURES = f"""
m AS (
  SELECT p.post_id, p.name AS pname, s.*
  FROM parts_b p JOIN summary s
    ON p.name IS NOT NULL AND p.name <> '' AND starts_with(s.name, p.name)
),
agg AS (
  SELECT post_id, count(*) AS n,
    '[' || array_to_string(list_sort(list_distinct(list(name))), ', ') || ']' AS names,
    arg_min(material_category_level_1_set, name) AS f1,
    arg_min(material_category_level_2_set, name) AS f2,
    arg_min(material_category_level_3_set, name) AS f3,
    count(DISTINCT (material_category_level_1_set, material_category_level_2_set,
                    material_category_level_3_set)) AS ndist,
    avg(number_of_nominal_sizes) AS a_ns, avg(average_tolerance) AS a_t,
    avg(tolerance_01) AS a_01, avg(tolerance_001) AS a_001, avg(tolerance_0001) AS a_0001,
    avg(number_of_pages) AS a_pages,
    max(coalesce(list_max(enclosing_cuboid_volumes_set), 0.0)) AS vmax,
    list_sort(list_distinct(list(enclosing_cuboid_volumes_set))) AS vsets
  FROM m GROUP BY post_id
),
feat AS (
  SELECT p.*, coalesce(a.n, 0) AS num_werk_results, CAST(a.n IS NOT NULL AS INTEGER) AS found_werk,
    a.names AS werk_names_list, a.f1 AS first_material_category_level_1_set,
    a.f2 AS first_material_category_level_2_set, a.f3 AS first_material_category_level_3_set,
    CASE WHEN p.name IS NULL OR p.name = '' THEN NULL WHEN a.ndist = 1 THEN 1 ELSE 0 END
      AS is_material_category_levels_same,
    a.a_ns AS average_number_of_nominal_sizes, a.a_t AS average_tolerance,
    a.a_01 AS average_tolerance_01, a.a_001 AS average_tolerance_001,
    a.a_0001 AS average_tolerance_0001, a.a_pages AS average_num_pages_per_result,
    {_label('a.a_ns', _exp_edges(10))} AS average_number_of_nominal_sizes_bucketed,
    {_label('a.a_01', _exp_edges(10))} AS average_tolerance_01_bucketed,
    {_label('a.a_001', _exp_edges(10))} AS average_tolerance_001_bucketed,
    {_label('a.a_0001', _exp_edges(10))} AS average_tolerance_0001_bucketed,
    coalesce(a.vmax, 0.0) AS max_enclosing_cuboid_volume,
    {_label('coalesce(a.vmax, 0.0)', _exp_edges(25))} AS max_enclosing_cuboid_volume_bucketed,
    CASE WHEN coalesce(a.vmax, 0.0) > 0 THEN ln(a.vmax) ELSE -999999.0 END
      AS log_max_enclosing_cuboid_volume,
    pow(coalesce(a.vmax, 0.0), 1.0 / 3.0) AS cube_root_max_enclosing_cuboid_volume,
    a.vsets AS enclosing_cuboid_volumes_set_of_sets
  FROM parts_b p LEFT JOIN agg a USING (post_id)
)"""

_FEATURE_BASE = f"WITH {_CURRENT},{_PARTS},{_FLAT},{_SUMMARY},{_FEATURES}"

PART_MATCH_SUMMARY_SQL = f"""
{_FEATURE_BASE}
SELECT post_id, num_werk_results, found_werk, werk_names_list, first_material_category_level_1_set,
  first_material_category_level_2_set, first_material_category_level_3_set,
  is_material_category_levels_same
FROM feat
"""

PART_MEAN_FEATURES_SQL = f"""
{_FEATURE_BASE}
SELECT post_id, average_number_of_nominal_sizes, average_tolerance, average_tolerance_01,
  average_tolerance_001, average_tolerance_0001, average_num_pages_per_result,
  average_number_of_nominal_sizes_bucketed, average_tolerance_01_bucketed,
  average_tolerance_001_bucketed, average_tolerance_0001_bucketed
FROM feat
"""

PART_VOLUME_FEATURES_SQL = f"""
{_FEATURE_BASE}
SELECT post_id, max_enclosing_cuboid_volume, max_enclosing_cuboid_volume_bucketed,
  log_max_enclosing_cuboid_volume, cube_root_max_enclosing_cuboid_volume,
  enclosing_cuboid_volumes_set_of_sets
FROM feat
"""

PRICE_TRAINING_TABLE_SQL = f"""
{_FEATURE_BASE}
SELECT post_id, name, unit_price, quantity, price_bucket, quantity_bucket, machining_process,
  material, num_werk_results, max_enclosing_cuboid_volume, average_tolerance_01_bucketed,
  average_tolerance_001_bucketed, average_tolerance_0001_bucketed,
  first_material_category_level_1_set
FROM feat
WHERE found_werk = 1 AND max_enclosing_cuboid_volume > 0 AND unit_price > 0
"""

PRICE_BY_MATERIAL_SQL = f"""
{_FEATURE_BASE}
SELECT first_material_category_level_1_set, count(*) AS num_parts, avg(unit_price) AS mean_unit_price,
  min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price
FROM feat
WHERE found_werk = 1 AND max_enclosing_cuboid_volume > 0 AND unit_price > 0
GROUP BY 1
"""

PART_PREFIX_MATCHES_SQL = f"""
WITH {_CURRENT},{_PARTS},{_FLAT},{_SUMMARY}
SELECT p.post_id, p.name AS part_name, s.name AS drawing_name
FROM parts_b p JOIN summary s
  ON p.name IS NOT NULL AND p.name <> '' AND starts_with(s.name, p.name)
"""

DRAWING_COVERAGE_BY_MONTH_SQL = f"""
{_FEATURE_BASE}
SELECT strftime(w.post_date, '%Y-%m') AS post_date_Ym, count(*) AS num_parts,
  count(*) FILTER (WHERE found_werk = 1) AS num_parts_with_drawing,
  100.0 * count(*) FILTER (WHERE found_werk = 1) / count(*) AS pct_covered
FROM feat JOIN wp_posts w ON w.ID = feat.post_id
GROUP BY 1
"""

_BIDS = f"""
bids_wide AS ({_wide('bid', ['manufacturer', 'bid_parts_0_won'], ', p.post_status, p.post_date')}
),
bids AS (
  SELECT post_id, TRY_CAST(trim(manufacturer) AS BIGINT) AS manufacturer,
    CASE WHEN bid_parts_0_won = '1' THEN 1 ELSE 0 END AS is_chosen, post_status, post_date,
    year(post_date) AS post_date_year, month(post_date) AS post_date_month,
    day(post_date) AS post_date_day,
    CAST(year(post_date) AS VARCHAR) || '-' || CAST(month(post_date) AS VARCHAR) AS post_date_year_month,
    strftime(post_date, '%Y-%m') AS post_date_Ym
  FROM bids_wide
)"""

BID_TABLE_SQL = f"""
WITH {_CURRENT},{_BIDS}
SELECT * FROM bids
"""

_QUOTES = f"""
quotes_wide AS ({_wide('quote', ['agency', 'project', 'bids', 'chosen_bids'])}
),
q0 AS (
  SELECT post_id, agency, TRY_CAST(trim(project) AS BIGINT) AS project,
    {_ids('bids')} AS bids, {_ids('chosen_bids')} AS chosen_bids
  FROM quotes_wide WHERE agency IS NULL OR agency NOT IN ('216', '439')
),
comp AS (
  SELECT q.post_id, list(b.manufacturer ORDER BY b.post_id) AS ms
  FROM q0 q, unnest(list_distinct(q.bids)) u(bid) JOIN bids b ON b.post_id = u.bid
  WHERE b.manufacturer IS NOT NULL GROUP BY q.post_id
),
win AS (
  SELECT q.post_id, list(b.manufacturer ORDER BY b.post_id) AS ms
  FROM q0 q, unnest(list_distinct(q.chosen_bids)) u(bid) JOIN bids b ON b.post_id = u.bid
  WHERE b.manufacturer IS NOT NULL GROUP BY q.post_id
),
quotes AS (
  SELECT q.*, coalesce(c.ms, []::BIGINT[]) AS competing_manufacturers,
    coalesce(w.ms, []::BIGINT[]) AS winning_manufacturers,
    CAST(len(coalesce(c.ms, [])) AS INTEGER) AS num_candidates, len(q.chosen_bids) > 0 AS is_bid_chosen
  FROM q0 q LEFT JOIN comp c USING (post_id) LEFT JOIN win w USING (post_id)
)"""

QUOTE_TABLE_SQL = f"""
WITH {_CURRENT},{_BIDS},{_QUOTES}
SELECT post_id, agency, project, bids, chosen_bids, competing_manufacturers, winning_manufacturers,
  num_candidates, is_bid_chosen
FROM quotes
"""

_PROJECTS = """
pr0 AS (
  SELECT r.post_id, r.agency, w.post_date AS project_creation_date, r.parts,
    CASE WHEN regexp_full_match(trim(r.approval_date), '[0-9]{8}')
         THEN CAST(TRY_STRPTIME(trim(r.approval_date), '%Y%m%d') AS TIMESTAMP) END AS approval_date,
    coalesce(TRY_CAST(trim(r.req_milling) AS INTEGER), 0) AS req_milling,
    coalesce(TRY_CAST(trim(r.req_turning) AS INTEGER), 0) AS req_turning,
    coalesce(TRY_CAST(trim(r.one_manufacturer) AS INTEGER), 0) AS one_manufacturer
  FROM wp_projects r JOIN wp_posts w ON w.ID = r.post_id AND w.post_type = 'project'
),
pq AS (
  SELECT post_id, CAST(coalesce(trunc(TRY_CAST(trim(quantity) AS DOUBLE)), 0) AS BIGINT) AS q
  FROM wp_parts
),
tot AS (
  SELECT pr0.post_id, sum(coalesce(pq.q, 0)) AS total
  FROM pr0, unnest(list_filter(list_transform(string_split(trim(trim(pr0.parts), '[]'), ','),
                               lambda x: TRY_CAST(trim(x) AS BIGINT)), lambda x: x IS NOT NULL)) u(pid)
  LEFT JOIN pq ON pq.post_id = u.pid
  GROUP BY pr0.post_id
),
qc AS (SELECT project, count(*) AS n FROM quotes WHERE project IS NOT NULL GROUP BY project),
projects AS (
  SELECT pr0.post_id, agency, project_creation_date, approval_date,
    CAST(floor(date_diff('microsecond', project_creation_date, approval_date) / 86400000000.0) AS BIGINT)
      AS num_days_from_creation_to_approval,
    req_milling, req_turning, one_manufacturer,
    CAST(CASE WHEN parts IS NULL THEN 0 ELSE len(string_split(parts, ',')) END AS INTEGER)
      AS num_distinct_parts,
    CAST(coalesce(tot.total, 0) AS BIGINT) AS total_quantity_of_parts,
    CAST(coalesce(qc.n, 0) AS BIGINT) AS is_quote_carried_out
  FROM pr0 LEFT JOIN tot USING (post_id) LEFT JOIN qc ON qc.project = pr0.post_id
)"""

_PROJECT_BASE = f"WITH {_CURRENT},{_BIDS},{_QUOTES},{_PROJECTS}"

PROJECT_TABLE_SQL = f"""
{_PROJECT_BASE}
SELECT * FROM projects
"""

PROJECT_BINS_SQL = f"""
{_PROJECT_BASE}
SELECT post_id, {_label('num_distinct_parts', [1, 4, 11, 20])} AS num_distinct_parts_binned,
  {_label('total_quantity_of_parts', [0, 1, 10, 30, 100, 200])} AS total_quantity_of_parts_binned
FROM projects
"""

MONTHLY_PROJECT_FUNNEL_SQL = f"""
{_PROJECT_BASE}
SELECT strftime(project_creation_date, '%Y-%m') AS project_creation_date_Ym, count(*) AS num_projects,
  CAST(sum(is_quote_carried_out) AS BIGINT) AS num_projects_with_quote,
  count(approval_date) AS num_projects_approved,
  100.0 * sum(is_quote_carried_out) / count(*) AS pct_projects_with_quote,
  CASE WHEN sum(is_quote_carried_out) > 0
       THEN 100.0 * count(approval_date) / sum(is_quote_carried_out) END AS pct_approved_out_of_with_quote
FROM projects GROUP BY 1
"""

AGENCY_CONVERSION_SQL = f"""
{_PROJECT_BASE}
SELECT agency, count(*) AS num_projects,
  count(*) FILTER (WHERE is_quote_carried_out > 0) AS num_projects_with_quote,
  count(approval_date) AS num_projects_approved,
  100.0 * count(*) FILTER (WHERE is_quote_carried_out > 0) / count(*) AS pct_with_quote,
  100.0 * count(approval_date) / count(*) AS pct_approved
FROM projects GROUP BY 1
"""

MONTHLY_BID_SUCCESS_SQL = f"""
WITH {_CURRENT},{_BIDS}
SELECT post_date_Ym, manufacturer, count(*) FILTER (WHERE is_chosen = 0) AS lost,
  count(*) FILTER (WHERE is_chosen = 1) AS won, count(*) AS total_bids,
  100.0 * count(*) FILTER (WHERE is_chosen = 1) / count(*) AS success_rate
FROM bids WHERE manufacturer IS NOT NULL GROUP BY 1, 2
"""

SUCCESS_BY_CANDIDATES_SQL = f"""
WITH {_CURRENT},{_BIDS},{_QUOTES}
SELECT num_candidates,
  nullif(count(*) FILTER (WHERE is_bid_chosen), 0) AS num_quotes_with_chosen_bid,
  nullif(count(*) FILTER (WHERE NOT is_bid_chosen), 0) AS num_quotes_without_chosen_bid,
  100.0 * nullif(count(*) FILTER (WHERE is_bid_chosen), 0)
    / (nullif(count(*) FILTER (WHERE is_bid_chosen), 0)
       + nullif(count(*) FILTER (WHERE NOT is_bid_chosen), 0)) AS success_rate
FROM quotes GROUP BY 1
"""

REFERENCED_BID_IDS_SQL = f"""
WITH {_CURRENT},{_BIDS},{_QUOTES}
SELECT DISTINCT u.bid_id FROM quotes, unnest(list_concat(bids, chosen_bids)) u(bid_id)
"""

DUPLICATE_QUOTE_CHECK_SQL = f"""
WITH {_CURRENT},{_BIDS},{_QUOTES}
SELECT project, count(*) AS num_quotes FROM quotes WHERE project IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

QUOTE_RESPONSE_TIMES_SQL = f"""
WITH {_CURRENT},{_BIDS},{_QUOTES},
fb AS (
  SELECT q.post_id, count(*) AS n, min(b.post_date) AS first
  FROM quotes q, unnest(list_distinct(q.bids)) u(bid)
  JOIN wp_posts b ON b.ID = u.bid AND b.post_type = 'bid'
  GROUP BY q.post_id
)
SELECT q.post_id, coalesce(fb.n, 0) AS num_bid_posts,
  date_diff('microsecond', w.post_date, fb.first) / 3600000000.0 AS first_bid_hours
FROM quotes q LEFT JOIN wp_posts w ON w.ID = q.post_id LEFT JOIN fb USING (post_id)
"""

_ROLES = """
um AS (SELECT * FROM wp_usermeta WHERE meta_key IN ('rel_manufacturer', 'rel_agency', 'wp_capabilities')),
firsts AS (
  SELECT user_id,
    arg_min(meta_value, umeta_id) FILTER (WHERE meta_key = 'rel_manufacturer' AND meta_value <> '') AS m,
    arg_min(meta_value, umeta_id) FILTER (WHERE meta_key = 'rel_agency' AND meta_value <> '') AS a,
    arg_min_null(meta_value, umeta_id) FILTER (WHERE meta_key = 'wp_capabilities') AS cap,
    count(*) FILTER (WHERE meta_key = 'wp_capabilities') AS ncap
  FROM um GROUP BY user_id
),
roles AS (
  SELECT user_id, 'manufacturer' AS user_type, TRY_CAST(trim(m) AS BIGINT) AS user_type_post_id,
    CASE WHEN contains(cap, '"vendor"') THEN 'vendor'
         WHEN contains(cap, '"pending_vendor"') THEN 'pending_vendor' ELSE '' END AS user_type_status
  FROM firsts WHERE m IS NOT NULL
  UNION ALL
  SELECT user_id, 'agency', TRY_CAST(trim(a) AS BIGINT), NULL FROM firsts WHERE a IS NOT NULL
)"""

USER_ENTITY_ROLES_SQL = f"""
WITH {_ROLES}
SELECT * FROM roles
"""

_MANUFACTURERS = """
mp AS (SELECT unnest(competing_manufacturers) AS mid FROM quotes),
mpc AS (SELECT mid, count(*) AS n FROM mp GROUP BY mid),
mw AS (SELECT unnest(winning_manufacturers) AS mid FROM quotes),
mwc AS (SELECT mid, count(*) AS n FROM mw GROUP BY mid),
vs AS (
  SELECT user_type_post_id AS mid,
    CASE WHEN bool_or(user_type_status = 'vendor') THEN 'vendor'
         WHEN bool_or(user_type_status = 'pending_vendor') THEN 'pending_vendor' END AS vendor_status
  FROM roles WHERE user_type = 'manufacturer' AND user_type_post_id IS NOT NULL GROUP BY 1
),
manufacturers AS (
  SELECT m.post_id, m.country,
    CASE WHEN m.vendors = '' THEN 0 ELSE TRY_CAST(trim(m.vendors) AS BIGINT) END AS vendors,
    coalesce(m.house, '') AS house,
    coalesce(TRY_CAST(trim(m.cnc_milling) AS INTEGER), 0) AS cnc_milling,
    coalesce(TRY_CAST(trim(m.cnc_turning) AS INTEGER), 0) AS cnc_turning,
    coalesce(m.cnc_turning_notes, '') AS cnc_turning_notes,
    coalesce(m.conventional_milling, '0') AS conventional_milling,
    coalesce(m.conventional_turning, '0') AS conventional_turning,
    coalesce(m.sheet_metal_press_break, '0') AS sheet_metal_press_break,
    coalesce(m.sheet_metal_punching, '0') AS sheet_metal_punching,
    coalesce(m.sheet_metal_weldings, '0') AS sheet_metal_weldings,
    coalesce(m.preffered_type_full_turnkey, '0') AS preffered_type_full_turnkey,
    coalesce(m.preffered_type_assemblies, '0') AS preffered_type_assemblies,
    w.post_title AS manufacturer_name, w.post_date AS manufacturer_creation_date,
    coalesce(mpc.n, 0) AS participation_count, vs.vendor_status,
    coalesce(mwc.n, 0) AS num_wins
  FROM wp_manufacturers m
  LEFT JOIN wp_posts w ON w.ID = m.post_id AND w.post_type = 'manufacturer'
  LEFT JOIN mpc ON mpc.mid = m.post_id LEFT JOIN mwc ON mwc.mid = m.post_id
  LEFT JOIN vs ON vs.mid = m.post_id
  WHERE m.post_id NOT IN (437, 590, 708, 1268, 24840)
)"""

_COUNTRY = """(CASE WHEN {c} IN ('IL', 'CN', 'HU', 'US', 'TR', 'TW', 'KP', 'MX', 'AF', 'IN', 'SV', 'HK',
  'KR', 'IT', 'TH', 'VN', 'GB', 'RS') THEN {c}
  WHEN {c} = 'India' THEN 'IN' WHEN {c} = 'Israel' THEN 'IL' WHEN {c} = 'China' THEN 'CN'
  WHEN {c} = 'Afghanistan' THEN 'AF' WHEN {c} = 'El Salvador' THEN 'SV' WHEN {c} = 'Hong Kong' THEN 'HK'
  END)"""

_MANUF_BASE = f"WITH {_CURRENT},{_BIDS},{_QUOTES},{_ROLES},{_MANUFACTURERS}"

MANUFACTURER_TABLE_SQL = f"""
{_MANUF_BASE}
SELECT * EXCLUDE (num_wins) FROM manufacturers
"""

MANUFACTURER_SCORECARD_SQL = f"""
{_MANUF_BASE}
SELECT post_id, manufacturer_name, participation_count, num_wins,
  CASE WHEN participation_count > 0 THEN 100.0 * num_wins / participation_count END AS win_rate,
  {_COUNTRY.format(c='country')} AS country_iso, vendor_status
FROM manufacturers
"""

MONTHLY_NEW_MANUFACTURERS_SQL = f"""
{_MANUF_BASE}
SELECT coalesce(strftime(manufacturer_creation_date, '%Y-%m'), '0-0') AS manufacturer_creation_date_Ym,
  count(*) AS num_manufacturers
FROM manufacturers GROUP BY 1
"""

MANUFACTURER_COUNTRY_ISO_SQL = f"""
SELECT post_id, country, {_COUNTRY.format(c='country')} AS country_iso FROM wp_manufacturers
"""

_PAIRS = f"""
qp AS (
  SELECT q.post_id AS post_id_quote, p.post_id AS post_id_project, p.agency, p.req_milling,
    p.req_turning, q.competing_manufacturers
  FROM quotes q JOIN projects p ON p.post_id = q.project
),
pairs AS (
  SELECT qp.post_id_quote, qp.post_id_project, m.post_id AS post_id_manuf, qp.agency,
    {_COUNTRY.format(c='m.country')} AS country, qp.req_milling, qp.req_turning, m.cnc_milling,
    m.cnc_turning, CAST(list_contains(qp.competing_manufacturers, m.post_id) AS INTEGER) AS is_manuf_bid
  FROM qp CROSS JOIN manufacturers m
),
sums AS (SELECT post_id_manuf, sum(is_manuf_bid) AS manuf_num_bids FROM pairs GROUP BY 1)"""

_PAIR_BASE = f"WITH {_CURRENT},{_BIDS},{_QUOTES},{_PROJECTS},{_ROLES},{_MANUFACTURERS},{_PAIRS}"

PROJECT_MANUFACTURER_PAIRS_SQL = f"""
{_PAIR_BASE}
SELECT * FROM pairs
"""

ACTIVE_MANUFACTURER_PAIRS_SQL = f"""
{_PAIR_BASE}
SELECT CAST(t.threshold AS BIGINT) AS threshold, p.post_id_quote, p.post_id_project, p.post_id_manuf,
  p.is_manuf_bid, CAST(s.manuf_num_bids AS BIGINT) AS manuf_num_bids
FROM pairs p JOIN sums s USING (post_id_manuf), (VALUES (1), (4)) t(threshold)
WHERE s.manuf_num_bids >= t.threshold
"""

CAPABILITY_LABELED_PAIRS_SQL = f"""
{_PAIR_BASE}
SELECT p.post_id_quote, p.post_id_project, p.post_id_manuf, p.req_milling, p.req_turning,
  p.cnc_milling, p.cnc_turning,
  CASE WHEN p.cnc_milling < p.req_milling OR p.cnc_turning < p.req_turning THEN 0
       ELSE p.is_manuf_bid END AS is_manuf_bid,
  CAST(s.manuf_num_bids AS BIGINT) AS manuf_num_bids
FROM pairs p JOIN sums s USING (post_id_manuf)
WHERE s.manuf_num_bids >= 4
"""

AGENCY_MANUFACTURER_BIDS_SQL = f"""
{_PAIR_BASE}
SELECT agency, post_id_manuf, CAST(sum(is_manuf_bid) AS BIGINT) AS num_bids
FROM pairs WHERE agency IS NOT NULL GROUP BY 1, 2
"""

_MEMO = """
memo AS (
  SELECT memo, min(rate) AS min_Rate, max(rate) AS max_Rate, count(rate) AS num_duplicates,
    avg(rate) AS average_Rate, min(quantity) AS min_Quantity, max(quantity) AS max_Quantity,
    string_agg(currency, ', ' ORDER BY line_id, currency) AS Currencies
  FROM po_lines WHERE memo IS NOT NULL GROUP BY memo
),
item AS (
  SELECT item_number, min(rate_eur) AS min_Rate, max(rate_eur) AS max_Rate,
    count(rate_eur) AS num_duplicates, avg(rate_eur) AS average_Rate,
    min(quantity) AS min_Quantity, max(quantity) AS max_Quantity
  FROM po_lines_eur WHERE item_number IS NOT NULL GROUP BY item_number
)"""

PO_PRICES_BY_MEMO_SQL = f"""
WITH {_MEMO}
SELECT * FROM memo
"""

PO_PRICES_BY_ITEM_SQL = f"""
WITH {_MEMO}
SELECT * FROM item
"""

MAIN_SPEND_ITEMS_SQL = """
WITH line AS (SELECT DISTINCT ON (line_id) * FROM po_lines),
item AS (
  SELECT currency, trim(translate(memo, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS item,
    count(*) AS num_lines, sum(rate::DOUBLE * quantity::DOUBLE) AS spend
  FROM line
  WHERE memo IS NOT NULL AND isfinite(rate::DOUBLE) AND isfinite(quantity::DOUBLE) AND rate > 0 AND quantity > 0
  GROUP BY ALL),
ranked AS (
  SELECT *, sum(spend) OVER (PARTITION BY currency) AS total,
    coalesce(sum(spend) OVER (PARTITION BY currency ORDER BY spend DESC, item ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead
  FROM item)
SELECT currency, item, num_lines, spend, 100 * spend / total AS spend_share FROM ranked WHERE ahead < 0.8 * total
"""

PO_GROUP_STATS_SQL = f"""
WITH {_MEMO}
SELECT l.line_id, l.memo, l.rate, l.quantity, l.currency, m.average_Rate, m.min_Rate, m.max_Rate,
  m.num_duplicates, m.Currencies
FROM po_lines l LEFT JOIN memo m ON m.memo = l.memo
"""

_PART_PO = """
ppo AS (
  SELECT p.post_id, p.name, p.unit_price,
    m.average_Rate AS memo_average_Rate, m.min_Rate AS memo_min_Rate, m.max_Rate AS memo_max_Rate,
    m.num_duplicates AS memo_num_duplicates,
    i.average_Rate AS item_average_Rate, i.min_Rate AS item_min_Rate, i.max_Rate AS item_max_Rate,
    i.num_duplicates AS item_num_duplicates
  FROM parts_b p LEFT JOIN memo m ON m.memo = p.name LEFT JOIN item i ON i.item_number = p.post_id
)"""

PART_PO_PRICES_SQL = f"""
WITH {_CURRENT},{_PARTS},{_MEMO},{_PART_PO}
SELECT * FROM ppo
"""

PRICE_VS_PO_RATE_SQL = f"""
WITH {_CURRENT},{_PARTS},{_MEMO},{_PART_PO}
SELECT post_id, name, unit_price, memo_average_Rate, unit_price / memo_average_Rate AS price_to_rate
FROM ppo WHERE unit_price > 0 AND memo_average_Rate > 0
"""

PO_PRICE_TRAINING_TABLE_SQL = f"""
{_FEATURE_BASE},{_MEMO}
SELECT f.post_id, f.name, f.unit_price, f.max_enclosing_cuboid_volume, m.average_Rate, m.min_Rate,
  m.max_Rate, m.num_duplicates
FROM feat f JOIN memo m ON m.memo = f.name
WHERE f.found_werk = 1 AND f.max_enclosing_cuboid_volume > 0 AND m.average_Rate IS NOT NULL
"""

DECODED_ID_LISTS_SQL = f"""
WITH c AS (
  SELECT post_id, meta_key, arg_max_null(meta_value, meta_id) AS v FROM wp_postmeta
  WHERE meta_key IN ('bids', 'chosen_bids', 'engineers', 'certifications') GROUP BY 1, 2
)
SELECT post_id, meta_key, {_ids('v')} AS ids FROM c
"""

AGENCY_TABLE_SQL = f"""
WITH {_CURRENT},
a AS ({_wide('agency', ['engineers'], ', p.post_title')})
SELECT post_id, coalesce(post_title, '') AS agency_name, {_ids('engineers')} AS engineers FROM a
"""

REPEATED_ATTRIBUTE_KEYS_SQL = """
SELECT post_id, meta_key, count(*) AS num_rows, max(meta_id) AS winning_meta_id
FROM wp_postmeta WHERE meta_key IS NOT NULL AND meta_key <> ''
GROUP BY 1, 2 HAVING count(*) > 1
"""

ATTRIBUTE_KEY_INVENTORY_SQL = """
SELECT p.post_type, m.meta_key, count(DISTINCT m.post_id) AS num_posts
FROM wp_postmeta m JOIN wp_posts p ON p.ID = m.post_id
WHERE m.meta_key IS NOT NULL AND m.meta_key <> '' AND NOT starts_with(m.meta_key, '_')
GROUP BY 1, 2
"""

DRAWING_FILE_QUARANTINE_SQL = """
WITH k AS (
  SELECT path, body, string_split(path, '/')[-1] AS fname FROM drawing_files
)
SELECT path, CASE WHEN NOT json_valid(body) THEN 'unparsable' ELSE 'wrong_shape' END AS reason
FROM k
WHERE fname IN ('TitleBlock.json', 'External_Dimensions.json', 'Measure.json')
  AND (NOT json_valid(body)
       OR (fname = 'Measure.json' AND json_type(body) <> 'ARRAY')
       OR (fname <> 'Measure.json' AND json_type(body) <> 'OBJECT'))
"""

HIDDEN_DRAWING_REPORT_SQL = f"""
WITH {_FLAT.split('g AS (')[0].rstrip().rstrip(',')}
SELECT rdir AS result_dir_full_path, name, count(*) AS file_count FROM f3
WHERE list_bool_or(list_transform(string_split(rdir, '/'), lambda x: starts_with(x, '_')))
GROUP BY 1, 2
"""


DISTINCT_PO_LINES_SQL = """
SELECT DISTINCT line_id, memo, rate, quantity, currency FROM po_lines
"""

CURRENT_ATTRIBUTES_SQL = """
SELECT post_id, meta_key, max(meta_id) AS meta_id, arg_max_null(meta_value, meta_id) AS meta_value
FROM wp_postmeta WHERE meta_key IS NOT NULL AND meta_key <> ''
GROUP BY post_id, meta_key
"""

APPEND_NEW_KEYS_SQL = """
WITH med AS (SELECT quantile_cont(meta_id, 0.5) AS m FROM wp_postmeta),
target AS (SELECT p.* FROM wp_postmeta p, med WHERE p.meta_id <= med.m)
SELECT meta_id, post_id, meta_key, meta_value FROM target
UNION ALL
SELECT b.meta_id, b.post_id, b.meta_key, b.meta_value FROM wp_postmeta b
WHERE b.post_id % 2 = 1 AND b.meta_id NOT IN (SELECT meta_id FROM target)
"""

DELETE_TRASH_POSTS_SQL = """
SELECT ID, post_author, post_type, post_title, post_status, post_date, post_date_gmt, post_modified_gmt
FROM wp_posts WHERE post_status IS DISTINCT FROM 'trash'
"""


ORACLES = {
    name[:-4].lower(): value for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str)
}
