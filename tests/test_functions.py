"""Scalar expressions: documented vectors, plus rule-based checks against
plain-Python versions of the same rules over many generated inputs."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from trendline.functions import dates, numbers, parsing, text


def one(spark, expr, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_duration_vectors(spark):
    cases = {"PT1H30M15S": 5415, "PT10M": 600, "PT45S": 45, "P0D": 0, "P1DT2H": 7200,
             "PT1.5S": 5, "PTH": None, None: None, "PT7.5S": 5, "P1DT0H": 0}
    got = one(spark, parsing.duration_seconds, list(cases), "string")
    assert got == list(cases.values())


def test_duration_with_days_vectors(spark):
    cases = {"P1DT2H": 93600, "P1W": 604800, "P2D": 172800, "PT1H": 3600, "P1DT0H": 86400,
             "P1W2DT1M": 777660, "P10DT2H": 871200, "PTH": None, "P1M": None, None: None}
    got = one(spark, lambda c: parsing.duration_seconds(c, include_days=True), list(cases), "string")
    assert got == list(cases.values())


def _duration_rule(s):
    if s is None:
        return None
    t = s[2:]
    total = 0
    for letter, weight in (("H", 3600), ("M", 60), ("S", 1)):
        if letter in t:
            m = re.search(r"([0-9]+)" + letter, t)
            if not m:
                return None
            total += int(m.group(1)) * weight
    return total


def _duration_with_days_rule(s):
    base = _duration_rule(s)
    if base is None:
        return None
    date_part = s.split("T", 1)[0]
    for letter, weight in (("W", 7 * 86400), ("D", 86400)):
        if letter in date_part:
            m = re.search(r"([0-9]+)" + letter, date_part)
            if not m:
                return None
            base += int(m.group(1)) * weight
    return base


def test_duration_with_days_matches_rule_on_generated_text(spark):
    rng = random.Random(11)
    alphabet = "PTWHMSD0123456789"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 10))) for _ in range(3000)]
    got = one(spark, lambda c: parsing.duration_seconds(c, include_days=True), values, "string")
    assert got == [_duration_with_days_rule(v) for v in values]


def test_duration_matches_rule_on_generated_text(spark):
    rng = random.Random(7)
    alphabet = "PTHMSD0123456789."
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    got = one(spark, parsing.duration_seconds, values, "string")
    assert got == [_duration_rule(v) for v in values]


def _compact_rule(v, units, decimals):
    x, i = float(v), 0
    while abs(x) >= 1000 and i < 3:
        x /= 1000.0
        i += 1
    if x % 1 == 0:
        return f"{int(x):.0f}{units[i]}"
    return f"{x:.{decimals}f}{units[i]}"


def test_compact_vectors(spark):
    views = {999: "999", 1000: "1 k", 1001: "1.0 k", 1150: "1.1 k", 1250: "1.2 k", -1500: "-1.5 k",
             999999: "1000.0 k", 2000000: "2 M", 1000000000000: "1000 B"}
    assert one(spark, numbers.compact_views, list(views), "bigint") == list(views.values())
    ticks = {0: "0", 1125: "1.12k", 1234567: "1.23M", 1500: "1.50k", 2000000: "2M",
             40000000000: "40B", 12345: "12.35k"}
    assert one(spark, numbers.compact_ticks, list(ticks), "bigint") == list(ticks.values())
    assert one(spark, numbers.compact_ticks, [0.5], "double") == ["0.50"]


def test_compact_matches_python_formatting(spark):
    rng = random.Random(11)
    values = [rng.choice([1, -1]) * int(10 ** rng.uniform(0, 13)) for _ in range(5000)]
    values += [1005, 1015, 1025, 1035, 2125, 12345, 999950, 999949, 0, 2 ** 31 + 7]
    assert one(spark, numbers.compact_views, values, "bigint") == \
        [_compact_rule(v, ("", " k", " M", " B"), 1) for v in values]
    assert one(spark, numbers.compact_ticks, values, "bigint") == \
        [_compact_rule(v, ("", "k", "M", "B"), 2) for v in values]


def test_counter_parsing(spark):
    cases = {"5000000000": 5000000000, "many": None, " 12 ": 12, "-3": -3, "+4": 4,
             "12.3 tys.": None, "": None, None: None, "1_000": None, "99999999999999999999": None}
    assert one(spark, parsing.parse_counter, list(cases), "string") == list(cases.values())


def test_timestamp_parsing_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-01-05T10:00:00Z", "2024-01-05T10:00:00+02:00")], "v string, c string")
        row = df.select(F.unix_micros(parsing.parse_video_published(F.col("v"))),
                        F.unix_micros(parsing.parse_channel_published(F.col("c"))),
                        F.unix_micros(parsing.parse_video_published(F.col("c")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    ten = int((dt.datetime(2024, 1, 5, 10, tzinfo=dt.timezone.utc) - epoch).total_seconds() * 1e6)
    eight = int((dt.datetime(2024, 1, 5, 8, tzinfo=dt.timezone.utc) - epoch).total_seconds() * 1e6)
    assert row[0] == ten and row[1] == eight and row[2] is None


def test_timestamp_vectors(spark):
    vals = ["2024-01-05T10:00:00.12345Z", "05.01.2024 10:00", None, "2024-02-30T10:00:00Z",
            "2024-01-05T10:00:00"]
    got = one(spark, parsing.parse_channel_published, vals, "string")
    assert got[0] == dt.datetime(2024, 1, 5, 10, 0, 0, 123450)
    assert got[1] is None and got[2] is None and got[3] is None
    assert got[4] == dt.datetime(2024, 1, 5, 10)


def test_text_vectors(spark):
    assert one(spark, text.fold_diacritics, ["Żółć ŁĄKA"], "string") == ["Żolc ŁĄKA"]
    assert one(spark, text.bold_text, ["Az 09!"], "string") == ["𝗔𝘇 𝟬𝟵!"]
    assert one(spark, text.category_hashtag, ["People & Blogs", "Music "], "string") == \
        ["#People_and_Blogs", "#Music_"]
    assert one(spark, text.channel_hashtag, ["A & B"], "string") == ["#A_&_B"]
    assert one(spark, text.display_label, ["Pets_and_Animals"], "string") == ["Pets and Animals"]
    assert one(spark, text.media_id, ["Media(media_id=123, size=9)", "error", None, "media_id=,"],
               "string") == ["123", None, None, None]


def test_wrap_label_matches_python_split(spark):
    rng = random.Random(3)
    pieces = ["a", "Żó", "x1", " ", " ", "\x1c", " ", "\t", "\n", "　", "​"]
    values = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 8))) for _ in range(2000)]
    got = one(spark, text.wrap_label, values, "string")
    assert got == ["\n".join(v.split()) for v in values]


def test_dates(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, d),) for d in range(1, 15)], "d date")
    starts = [r[0] for r in df.select(dates.week_start(F.col("d"))).collect()]
    for day, start in zip(range(1, 15), starts):
        day = dt.date(2024, 1, day)
        assert start.weekday() == 6 and 0 <= (day - start).days < 7
    label = spark.range(1).select(dates.date_range_label(dt.date(2024, 1, 8))).first()[0]
    assert label == "01.01.2024 - 08.01.2024"
