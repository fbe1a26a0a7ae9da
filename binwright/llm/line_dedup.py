"""Removing lines that many documents share, with built-in functions only."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwright.functions.columns import quoted, named_struct
from binwright.llm.batches import fingerprint
from binwright.plans.skew import with_join_hint, lookup_join
from binwright.plans.staging import frees_its_tables, stage

_WHITESPACE = " \t\n\x0b\x0c\r"


@frees_its_tables
def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Rewrite ``text`` without its common lines, and add ``n_lines`` (before) and ``n_dropped``.

    A line's key is the line without blanks at its ends and with A to Z in lower case. A key of at least
    ``min_length`` characters that ``min_documents`` documents hold stays only in that with the largest ``doc_id``.

    A null or empty text is one empty line and is returned as it is. Rows that share an id count as one document
    and are all returned; null is the smallest id. Other columns pass through, unless named like the two new ones.
    A text of any length is rebuilt in linear time, and no rows give no rows.
    """
    rows = docs.select(
        F.struct(*map(quoted, docs.drop("n_lines", "n_dropped").columns)).alias("row"),
        named_struct(doc_id="doc_id", text=F.xxhash64("text")).alias("document"),
    )
    lines, dropped = F.col("lines"), F.col("dropped")
    positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    remainder = F.array_join(
        F.transform(positions, lambda position: lines[position]), "\n"
    )
    return (
        rows.join(
            with_join_hint(
                stage(_find_duplicate_line_positions(rows, min_documents, min_length))
            ),
            "document",
            "left",
        )
        .withColumn("lines", _split_lines())
        .withColumn(
            "row",
            F.col("row").withField(
                "text", F.when(dropped.isNull(), _text_column()).otherwise(remainder)
            ),
        )
        .select(
            "row.*",
            F.size(lines).cast("long").alias("n_lines"),
            F.coalesce(F.array_size(dropped), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )


def _find_duplicate_line_positions(
    rows: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """The positions ``dropped`` from each ``document`` that loses any. Only hashes are shuffled, never lines."""
    line = F.col("line")
    characters = F.col("characters")
    # Lower-casing is much faster than translating, and does the same to a line that is all ASCII.
    key = F.when(characters == F.octet_length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    occurrences = stage(
        rows.select("document", F.posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", F.btrim(line, F.lit(_WHITESPACE)))
        .withColumn("characters", F.length(line))
        .filter(characters >= min_length)
        .select("document", "position", fingerprint(key).alias("hash"))
        .select("document", "position", "hash.*")
    )
    holder = F.col("document.doc_id")
    common = stage(
        occurrences.groupBy("high", "low", holder.alias("doc_id"))
        .agg(F.count("*").alias("lines"))
        .groupBy("high", "low")
        .agg(
            F.count("*").alias("documents"),
            F.max("doc_id").alias("keeper"),
            F.sum("lines").alias("lines"),
        )
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    return (
        lookup_join(occurrences, common, ["high", "low"], "inner", rows="lines")
        .filter(~holder.eqNullSafe(F.col("keeper")))
        .groupBy("document")
        .agg(F.collect_set("position").alias("dropped"))
    )


def _text_column() -> Column:
    return F.col("row.text").cast("string")


def _split_lines() -> Column:
    return F.split(F.coalesce(_text_column(), F.lit("")), "\n")
