"""Documents made up for the tests: nulls, empty and very long texts, copies, clashing column names."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, digest string, run int, label string, size string"
WORDS = "the quick brown fox jumps over a lazy dog while seven wizards mix their strange potions at dawn".split()


def prose(seed: int, words: int) -> str:
    return " ".join(Random(seed).choices(WORDS, k=words))


def rows() -> list[tuple]:
    texts = [None, "", " \t\n", "one", "one  two", "one\ttwo ", "one two ", "Ünï ƒødé 漢字   x", "a" * 50_000,
             prose(3, 20_000), *(prose(i, 60) for i in range(8)), *(prose(1, 60) for _ in range(12)), "12345 !!"]
    made = [(i, t, [None, "en", "fr"][i % 3], [None, "s1", "s2", "ß"][i % 4], "x", 1, "y", "z") for i, t in enumerate(texts)]
    return made


def documents(spark: SparkSession, extra: list[tuple] = ()) -> DataFrame:
    return spark.createDataFrame([*rows(), *extra], SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
