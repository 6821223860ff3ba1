"""Property tests: generated inputs against plain Python models."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.functions.parsing import sensor_reading_fields
from eventlens.functions.text import java_space_split


def java_split(line: str) -> list[str]:
    """Python model of Java's ``line.split(" ")``."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t\r,é", max_size=12), min_size=1, max_size=40))
def test_tokenizer_matches_java_split(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.toks) for r in df.select("i", java_space_split(F.col("line")).alias("toks")).collect()}
    assert got == {i: java_split(s) for i, s in enumerate(lines)}


def valid_reading(line: str):
    """Python model of the valid-reading rule."""
    parts = line.split(",")
    if len(parts) < 3:
        return None

    def as_int(text, lo, hi):
        body = text[1:] if text[:1] in "+-" else text
        if not body or not all("0" <= c <= "9" for c in body):
            return None
        value = int(text)
        return value if lo <= value <= hi else None

    ts = as_int(parts[1], -(2**63), 2**63 - 1)
    vc = as_int(parts[2], -(2**31), 2**31 - 1)
    if ts is None or vc is None:
        return None
    return (parts[0], ts, vc)


numbers = st.one_of(
    st.integers(-(2**64), 2**64).map(str),
    st.integers(0, 99).map(lambda n: f"+{n}"),
    st.sampled_from(["", " 5", "5 ", "1.0", "n/a", "2147483648", "-2147483648", "١٢", "5\r", "0x1"]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["s1", "S1", " s1", ""]), numbers, numbers, st.sampled_from(["", ",x"])), min_size=1, max_size=30))
def test_reading_rule_matches_model(spark, fields):
    lines = [f"{i},{t},{v}{rest}" for i, t, v, rest in fields] + ["s1,1", ""]
    df = spark.createDataFrame([(k, s) for k, s in enumerate(lines)], "k int, line string")
    f = sensor_reading_fields(F.col("line"))
    got = {
        r.k: ((r.id, r.ts, r.vc) if r.valid else None)
        for r in df.select("k", f["id"].alias("id"), f["ts"].alias("ts"), f["vc"].alias("vc"), f["valid"].alias("valid")).collect()
    }
    assert got == {k: valid_reading(s) for k, s in enumerate(lines)}
