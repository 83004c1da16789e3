"""Joining texts that are spelled almost alike, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pieces(value: str, most: int) -> Column:
    """The text's length and ``most`` + 1 pieces of it, of about equal length."""
    count = most + 1
    return F.expr(f"""transform(sequence(0, {most}), i -> struct(char_length({value}) AS size, i AS place,
        substring({value}, i * char_length({value}) div {count} + 1,
                  (i + 1) * char_length({value}) div {count} - i * char_length({value}) div {count}) AS piece))""")


def _places(value: str, most: int) -> Column:
    """Every part of the text that a similar text of up to ``most`` more or fewer characters may have as its piece."""
    count = most + 1
    return F.expr(f"""array_distinct(flatten(flatten(transform(
        sequence(greatest(char_length({value}) - {most}, 1), char_length({value}) + {most}), size -> transform(
        sequence(0, {most}), i -> transform(filter(
        sequence(i * size div {count} - {most}, i * size div {count} + {most}),
        at -> at >= 0 AND at + (i + 1) * size div {count} - i * size div {count} <= char_length({value})),
        at -> struct(size, i AS place,
              substring({value}, at + 1, (i + 1) * size div {count} - i * size div {count}) AS piece)))))))""")


def similar_values(asked: DataFrame, known: DataFrame, most: int) -> DataFrame:
    """All pairs (asked, known) of texts at most ``most`` edits apart, with their distance.

    An edit inserts, deletes or replaces one character. Both inputs have one
    column of texts; NULL and empty ones take no part and repeats count once.
    With ``most`` edits, one of ``most`` + 1 pieces of a text is left as it is
    and moves by ``most`` places at most, so the texts that share such a piece
    are all that need comparing.
    """
    def texts(df: DataFrame, name: str) -> DataFrame:
        return df.toDF(name).where(F.col(name) != "").distinct()

    indexed = texts(known, "known").select("known", F.inline(_pieces("known", most)))
    looked_up = texts(asked, "asked").select("asked", F.inline(_places("asked", most)))
    pairs = looked_up.join(indexed, ["size", "place", "piece"]).select("asked", "known")
    # -1 stands for texts further apart.
    return (pairs.withColumn("distance", F.levenshtein("asked", "known", most)).where("distance >= 0").distinct())
