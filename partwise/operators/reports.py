"""Marketplace reports: monthly bid success, project funnel, manufacturers, candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.functions.columns import country_iso, year_month
from partwise.operators.entities import manufacturer_counts


def pct(num, den):
    """100 * num / den, null when den is 0 or null."""
    return F.try_divide(F.lit(100.0) * num, den.cast("double"))


def monthly_bid_success(bids: DataFrame) -> DataFrame:
    """Per bid month and manufacturer: lost, won, total bids and success percentage."""
    return (bids.where(F.col("manufacturer").isNotNull())
            .groupBy("post_date_Ym", "manufacturer")
            .agg(F.count_if(F.col("is_chosen") == 0).alias("lost"),
                 F.count_if(F.col("is_chosen") == 1).alias("won"))
            .withColumn("total_bids", F.col("lost") + F.col("won"))
            .withColumn("success_rate", pct(F.col("won"), F.col("total_bids"))))


def monthly_project_funnel(projects: DataFrame) -> DataFrame:
    """Per creation month: projects, projects with a quote (a count), approved, two percentages."""
    return (projects.groupBy(year_month("project_creation_date").alias("project_creation_date_Ym"))
            .agg(F.count("*").alias("num_projects"),
                 F.sum("is_quote_carried_out").cast("bigint").alias("num_projects_with_quote"),
                 F.count("approval_date").alias("num_projects_approved"))
            .withColumns({
                "pct_projects_with_quote": pct(F.col("num_projects_with_quote"), F.col("num_projects")),
                "pct_approved_out_of_with_quote": pct(F.col("num_projects_approved"),
                                                      F.col("num_projects_with_quote")),
            }))


def monthly_new_manufacturers(manufacturers: DataFrame) -> DataFrame:
    """Manufacturers per creation month; undated ones under '0-0'."""
    return (manufacturers.groupBy(year_month("manufacturer_creation_date", "0-0")
                                  .alias("manufacturer_creation_date_Ym"))
            .agg(F.count("*").alias("num_manufacturers")))


def success_by_candidates(quotes: DataFrame, fill_missing: bool = False) -> DataFrame:
    """Per candidate count: quotes with and without a chosen bid and the success percentage.

    A side with no quotes is null (not 0) unless ``fill_missing``, and then
    the rate is null too.
    """
    def side(flag):
        n = F.count_if(F.col("is_bid_chosen") == flag)
        return n if fill_missing else F.when(n > 0, n)

    out = quotes.groupBy("num_candidates").agg(
        side(True).alias("num_quotes_with_chosen_bid"),
        side(False).alias("num_quotes_without_chosen_bid"))
    w, wo = F.col("num_quotes_with_chosen_bid"), F.col("num_quotes_without_chosen_bid")
    return out.withColumn("success_rate", pct(w, w + wo))


def agency_conversion(projects: DataFrame) -> DataFrame:
    """Per agency text: projects, with a quote, approved, and both percentages of all projects."""
    return (projects.groupBy("agency")
            .agg(F.count("*").alias("num_projects"),
                 F.count_if(F.col("is_quote_carried_out") > 0).alias("num_projects_with_quote"),
                 F.count("approval_date").alias("num_projects_approved"))
            .withColumns({
                "pct_with_quote": pct(F.col("num_projects_with_quote"), F.col("num_projects")),
                "pct_approved": pct(F.col("num_projects_approved"), F.col("num_projects")),
            }))


def manufacturer_scorecard(manufacturers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per manufacturer: quotes competed on, wins, win percentage, ISO country, vendor status."""
    wins = manufacturer_counts(quotes, "winning_manufacturers", "num_wins")
    return (manufacturers.join(wins, "post_id", "left").select(
        "post_id", "manufacturer_name", "participation_count",
        F.coalesce("num_wins", F.lit(0)).cast("bigint").alias("num_wins"),
        pct(F.coalesce("num_wins", F.lit(0)), F.col("participation_count")).alias("win_rate"),
        country_iso("country").alias("country_iso"), "vendor_status"))


def quote_response_times(quotes: DataFrame, posts: DataFrame) -> DataFrame:
    """Per quote: distinct listed ids that are bid posts, and hours from quote to first bid."""
    bid_posts = posts.where(F.col("post_type") == "bid").select(
        F.col("ID").alias("bid"), F.col("post_date").alias("bid_date"))
    quote_dates = posts.where(F.col("post_type") == "quote").select(
        F.col("ID").alias("post_id"), F.col("post_date").alias("quote_date"))
    firsts = (quotes.select("post_id", F.explode(F.array_distinct("bids")).alias("bid"))
              .join(bid_posts, "bid")
              .groupBy("post_id").agg(F.count("*").alias("num_bid_posts"),
                                      F.min("bid_date").alias("first_bid")))
    hours = F.timestamp_diff("MICROSECOND", F.col("quote_date"), F.col("first_bid")) / 3.6e9
    return (quotes.select("post_id").join(quote_dates, "post_id", "left")
            .join(firsts, "post_id", "left")
            .select("post_id", F.coalesce("num_bid_posts", F.lit(0)).cast("bigint").alias("num_bid_posts"),
                    hours.cast("double").alias("first_bid_hours")))


def drawing_coverage_by_month(match_summary: DataFrame, posts: DataFrame) -> DataFrame:
    """Per part creation month: parts, parts with a matched drawing, coverage percentage."""
    dates = posts.select(F.col("ID").alias("post_id"), "post_date")
    return (match_summary.join(dates, "post_id").groupBy(year_month("post_date").alias("post_date_Ym"))
            .agg(F.count("*").alias("num_parts"),
                 F.count_if(F.col("found_werk") == 1).alias("num_parts_with_drawing"))
            .withColumn("pct_covered", pct(F.col("num_parts_with_drawing"), F.col("num_parts"))))


def price_by_material(training: DataFrame) -> DataFrame:
    """Per first-match level-1 material set: part count and unit-price mean, min and max."""
    return training.groupBy("first_material_category_level_1_set").agg(
        F.count("*").alias("num_parts"), F.avg("unit_price").alias("mean_unit_price"),
        F.min("unit_price").alias("min_unit_price"), F.max("unit_price").alias("max_unit_price"))


def referenced_bid_ids(quotes: DataFrame) -> DataFrame:
    """Distinct bid ids named by any quote's bid or chosen-bid list."""
    return quotes.select(F.explode(F.concat("bids", "chosen_bids")).alias("bid_id")).distinct()


def duplicate_quote_check(quotes: DataFrame) -> DataFrame:
    """Projects named by more than one quote, with the number of quotes."""
    return (quotes.where(F.col("project").isNotNull()).groupBy("project")
            .agg(F.count("*").alias("num_quotes")).where(F.col("num_quotes") > 1))


def warn_duplicate_quotes(duplicates: DataFrame, log) -> int:
    """Log a warning per project with several quotes; rows are fetched one partition at a time."""
    projects = 0
    for row in duplicates.toLocalIterator():
        log.warning("project %s has %d quotes", row["project"], row["num_quotes"])
        projects += 1
    return projects
