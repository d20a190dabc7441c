"""Fuzzy search for short licence notices in whole texts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructType

#: Phrases that must stand word for word, and the labels they give.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that may be misspelt or reworded by a few letters, and the labels they give.
NOTICES = {
    "gnu general public license": "gpl",
    "under the gnu general public license": "gpl",
    "terms of the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license version": "apache",
    "apache license 2 0": "apache",
    "under the apache license version": "apache",
    "terms of the apache license": "apache",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "licensed under cc by": "cc-by",
    "creative commons attribution": "cc-by",
    " apache license ": "apache",
    " bsd license ": "bsd",
    " isc license ": "isc",
    " mit license ": "mit",
    " sil open font license ": "ofl",
    " zlib license ": "zlib",
}
#: Short names and identifiers, which a letter would turn into others: they stand word for word.
NAMES = {
    "gnu gpl": "gpl",
    "gnu lgpl": "lgpl",
    "gnu agpl": "agpl",
    "mpl license": "mpl",
    "sil license": "ofl",
    "spdx license identifier agpl": "agpl",
    "spdx license identifier apache": "apache",
    "spdx license identifier bsd": "bsd",
    "spdx license identifier cc by": "cc-by",
    "spdx license identifier epl": "epl",
    "spdx license identifier gpl": "gpl",
    "spdx license identifier isc": "isc",
    "spdx license identifier lgpl": "lgpl",
    "spdx license identifier mit": "mit",
    "spdx license identifier mpl": "mpl",
    "spdx license identifier ofl": "ofl",
    "spdx license identifier zlib": "zlib",
}
#: Letters of a notice for each error allowed.
LETTERS_PER_ERROR = 10
#: Bytes as they count in words: A-Z in lower case, digits, letters and all beyond ASCII; else a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def exact_places(joined: bytes, phrase: str) -> Iterator[int]:
    """Word positions at which the phrase starts in words joined (and enclosed) by blanks."""
    needle, at, word = f" {phrase} ".encode(), 0, 0
    while (found := joined.find(needle, at)) >= 0:
        word += joined.count(b" ", at, found)
        yield word
        at, word = found + 1, word + 1


def seeds(notice: str) -> list[tuple[bytes, int]]:
    """The notice cut into one piece more than the errors allowed, so one piece must stand unharmed."""
    pieces = len(notice) // LETTERS_PER_ERROR + 1
    cuts = [len(notice) * i // pieces for i in range(pieces + 1)]
    return [(notice[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]


def notice_pattern(notice: str) -> regex.Pattern:
    """Finds the notice within its errors.

    A notice between blanks is a short name: only its last word may be misspelt, so that "omit
    license" and "mit Linse" are no MIT licence.
    """
    fixed, free, end = (f"{notice[:notice.rindex(' ', 0, -1)]} ", notice.split()[-1], " ") if notice[0] == " " else ("", notice, "")
    return regex.compile(b"(?b)%b(?:%b){e<=%d}%b" % (fixed.encode(), free.encode(), len(notice) // LETTERS_PER_ERROR, end.encode()))


def fuzzy_places(joined: bytes, notice: str, pattern: regex.Pattern) -> list[tuple[int, int, int]]:
    """Byte spans that match the notice within its errors, and the errors: (start, end, errors).

    Seeds locate the candidates; windows that overlap are searched as one.
    """
    slack = len(notice) // LETTERS_PER_ERROR
    windows = []
    for seed, offset in seeds(notice):
        at = joined.find(seed)
        while at >= 0:
            windows.append((max(0, at - offset - slack), at - offset + len(notice) + slack))
            at = joined.find(seed, at + 1)
    merged: list[list[int]] = []
    for a, b in sorted(windows):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(b, merged[-1][1])
        else:
            merged.append([a, b])
    found, shared = [], notice.startswith(" ")
    while merged:
        a, b = merged.pop()
        # The best match may stand behind others, so both sides of it are searched; names share blanks.
        if m := pattern.search(joined, a, b):
            found.append((m.start(), m.end(), sum(m.fuzzy_counts)))
            merged += [[a, m.start() + shared], [m.end() - shared, b]]
    return sorted(found)


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Search every whole text for licence phrases and names and, with a few errors, for longer notices.

    Returns ``doc_id``, ``n_words``; of the exact phrases ``n_base`` (all places), ``first_word``
    and ``last_word`` (smallest and largest start) and ``base_labels``; ``labels`` of phrases and
    notices together; ``score``, one less the share of wrong letters of the best match, or 0; and
    ``notices`` with label, word position and errors of each match of a name or notice.  Null texts are
    empty; repeated rows give a row each.
    """
    notice = StructType().add("label", StringType()).add("word", LongType()).add("errors", IntegerType())
    schema = StructType([docs.select(docs[id_column].alias("doc_id")).schema[0]])
    for name, kind in (("n_words", LongType()), ("n_base", LongType()), ("first_word", LongType()),
                       ("last_word", LongType()), ("base_labels", StringType()), ("labels", StringType()),
                       ("score", DoubleType()), ("notices", ArrayType(notice))):
        schema = schema.add(name, kind)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns: Mapping[str, regex.Pattern] = {n: notice_pattern(n) for n in NOTICES}
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                words = (text or "").encode().translate(WORD_BYTES).split()
                joined = b" %b " % b" ".join(words)
                base = [(at, label) for phrase, label in PHRASES.items() for at in exact_places(joined, phrase)]
                fuzzy = [(NOTICES[n], joined.count(b" ", 0, start + 1) - 1, errors, 1 - errors / len(n))
                         for n, pattern in patterns.items() for start, _, errors in fuzzy_places(joined, n, pattern)]
                fuzzy += [(label, at, 0, 1.0) for name, label in NAMES.items() for at in exact_places(joined, name)]
                exact = {label for _, label in base}
                starts = [at for at, _ in base]
                rows.append((len(words), len(base), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(exact)), ",".join(sorted(exact | {f[0] for f in fuzzy})),
                             1.0 if base else max((f[3] for f in fuzzy), default=0.0),
                             [{"label": f[0], "word": max(0, f[1]), "errors": f[2]} for f in fuzzy]))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(
                pa.struct([("label", pa.string()), ("word", pa.int64()), ("errors", pa.int32())]))]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 8, kinds)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], schema.names)

    return docs.select(docs[id_column].alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(search, schema)
