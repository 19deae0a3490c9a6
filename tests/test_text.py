"""Tokenizers, stop words, previews and crawl-time parsing on hand-made rows."""

from pyspark.ml.feature import StopWordsRemover

from wordloom.functions.text import (
    DEFAULT_ENGLISH_STOP_WORDS, crawl_time, regex_words, text_preview, token_preview, without_words,
)
from wordloom.operators.tokens import default_stop_words, remove_stop_words, tokenize


def test_stop_word_constant_matches_spark(spark):
    assert list(DEFAULT_ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(DEFAULT_ENGLISH_STOP_WORDS) == 181


def test_regex_tokens(spark):
    rows = [("I've a  café_2, 10.7!",), (" a  B\tc \n",), ("!!! ???",), ("   ",), ("",), (None,),
            ("Below you'll find some great videos",)]
    df = spark.createDataFrame(rows, "text string")
    got = [r[0] for r in df.select(regex_words("text")).collect()]
    assert got == [["i", "ve", "a", "caf", "_2", "10", "7"], ["a", "b", "c"], [], [], [], [],
                   ["below", "you", "ll", "find", "some", "great", "videos"]]


def test_regex_stage_matches_expression(spark):
    df = spark.createDataFrame([(1, "Naïve KKelvin İstanbul 10.7 you'll"), (2, None)],
                               "doc_id long, text string")
    staged = [r["words"] for r in tokenize(df).orderBy("doc_id").collect()]
    direct = [r[0] for r in df.orderBy("doc_id").select(regex_words("text")).collect()]
    assert staged == direct


def test_whitespace_tokens(spark):
    rows = [("I've a  café_2, 10.7!",), (" a  B\tc \n",), ("!!! ???",), ("   ",), ("",)]
    df = spark.createDataFrame(rows, "text string")
    got = [r["words"] for r in tokenize(df, "whitespace").collect()]
    assert got == [["i've", "a", "", "café_2,", "10.7!"], ["", "a", "", "b", "c"], ["!!!", "???"], [], [""]]


def test_stop_words_keep_order_repeats_and_empty_tokens(spark):
    df = spark.createDataFrame([(["", "the", "x", "rich", "the", "get", "get", "ll", "s", "t"],)],
                               "words array<string>")
    expected = ["", "x", "rich", "get", "get", "ll"]
    assert remove_stop_words(df).first()["filtered_words"] == expected
    assert df.select(without_words("words", default_stop_words())).first()[0] == expected


def test_previews(spark):
    df = spark.createDataFrame([("héllo wörld", ["a", "b"]), ("", [])], "text string, words array<string>")
    rows = df.select(text_preview("text", 3), token_preview("words")).collect()
    assert rows[0][0] == "hél..." and rows[0][1] == "a, b..."
    assert rows[1][0] == "..." and rows[1][1] == "..."


def test_crawl_time_formats(spark):
    values = ["2021-03-05T10:11:12Z", "2021-03-05 10:11:12", "", None, "0000-00-00T00:00:00Z",
              "2021-02-30T00:00:00Z", "2021-03-05T10:11:12", "yesterday"]
    df = spark.createDataFrame([(v,) for v in values], "ts string")
    got = [r[0] for r in df.select(crawl_time("ts").cast("string")).collect()]
    assert got[:2] == ["2021-03-05 10:11:12", "2021-03-05 10:11:12"]
    assert got[2:] == [None] * 6
