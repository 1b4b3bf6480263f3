"""Find licence texts by the digest of their canonical form.

Case, punctuation, white space, copyright lines and equivalent spellings don't
change a licence, so they are removed before hashing.  A document whose entire
text is a known licence, and each line that is by itself a known notice, is then
found by comparing digests; no part of a text is searched for.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.license_texts import TEXTS

#: Lines that name the owner, not the terms.
COPYRIGHT_LINE = r"(?m)^\W*(?:copyright\b|\(c\)|©|all rights reserved).*$"
#: Equivalent spellings, as patterns over lower-case words; both spellings get the same form.
SPELLINGS = [
    (r"\bsub[\s-]licen", "sublicen"),
    (r"\bnon[\s-](?=commercial|infring)", "non"),
    (r"\bcopyright\s+owner", "copyright holder"),
    (r"\bwhilst\b", "while"),
    (r"\bhttps?://", " "),
    (r"cence\b", "cense"),
    (r"(?<=\w{3})is(?=e[ds]?\b|ing\b|ations?\b)", "iz"),
    (r"(?<=\w{2})our(?=s?\b|able\b|ed\b|ite\b)", "or"),
]


def canonical(text: Column) -> Column:
    """Lower-case words with one blank between them, without copyright lines and with one spelling each."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    for pattern, form in SPELLINGS:
        text = F.regexp_replace(text, pattern, form)
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def license_digests(spark: SparkSession, texts: Sequence[tuple[str, str]]) -> DataFrame:
    """(digest, license) of the known texts; of two licences with one canonical text the first by name stays."""
    # A text may also be set on one line, with or without the copyright lines it was published with.
    one_line = [(name, " ".join(t.split())) for name, text in texts if "\n" in text for t in (text, re.sub(COPYRIGHT_LINE, " ", text, flags=re.I))]
    known = spark.createDataFrame([*texts, *one_line], "license string, text string").where(canonical(F.col("text")) != "")
    return known.select("license", F.sha2(canonical(F.col("text")), 256).alias("digest")).groupBy("digest").agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, texts: Sequence[tuple[str, str]] = TEXTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: digest of the whole text, ``license`` if that is a known one, and ``notices``.

    ``notices`` are the known licences that single lines state, sorted, each
    once.  NULL text has a NULL digest; a text without words matches nothing.
    """
    digests = license_digests(docs.sparkSession, texts)
    # The known texts are a parameter, so their digests fit the driver and every task.
    names = {r["digest"]: r["license"] for r in digests.collect()}
    lookup = F.create_map(*(F.lit(x) for pair in names.items() for x in pair)) if names else F.lit(None).cast("map<string,string>")
    lines = F.filter(F.split(text_col, r"\n"), lambda line: F.length(line) > 0)
    notices = F.array_sort(F.array_distinct(F.array_compact(F.transform(
        lines, lambda line: F.element_at(lookup, F.sha2(canonical(line), 256))))))
    whole = docs.select(F.col(id_col), F.sha2(canonical(F.col(text_col)), 256).alias("digest"),
                        F.coalesce(notices, F.array().cast("array<string>")).alias("notices"))
    return whole.join(F.broadcast(digests), "digest", "left").select(id_col, "digest", "license", "notices")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that all documents are or state."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
