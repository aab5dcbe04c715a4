"""Property checks of column functions against plain-Python statements of them."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.functions import columns as C

money = st.decimals(min_value=Decimal("-100000"), max_value=Decimal("100000"), places=2,
                    allow_nan=False, allow_infinity=False)


def plain_text(x: float) -> str:
    """Shortest round-trip digits, no exponent, no trailing '.0'."""
    text = format(Decimal(repr(x)), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text


@settings(max_examples=5, deadline=None)
@given(st.lists(money, min_size=50, max_size=50))
def test_number_text_is_plain_shortest_decimal(spark, values):
    floats = [float(v) for v in values] + [10.0, 1e7, 0.0005, 123456789.25]
    df = spark.createDataFrame([(f,) for f in floats], "d double")
    got = [r[0] for r in df.select(C.number_text("d")).collect()]
    assert got == [plain_text(f) for f in floats]


def host_of(u: str) -> str:
    for prefix in ("android-app://", "http://", "https://"):
        u = u.replace(prefix, "")
    return u.split("/")[0].split("?")[0]


def path_of(u: str) -> str:
    for prefix in ("http://", "https://"):
        u = u.replace(prefix, "")
    slash = u.find("/") + 1
    pos = slash if slash > 0 else u.find("?")  # -1 when there is no '?'
    tail = u if pos < 0 else u[pos:]
    return tail.split("?")[0]


def param_of(u: str, name: str):
    parts = u.split(f"{name}=")
    value = parts[1].split("&")[0] if len(parts) > 1 else ""
    return value or None


pieces = st.sampled_from(["http://", "https://", "android-app://", "a.b", "x.com:80", "/", "?", "&", "page=",
                          "xpage=", "2", "v1", "#frag", "utm_source=", "loader", ""])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(pieces, max_size=8).map("".join), min_size=60, max_size=60))
def test_url_parts_follow_string_slicing(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    rows = df.select(C.url_host("u"), C.url_path("u"), C.url_parameter("u", "page")).collect()
    for u, r in zip(urls, rows):
        assert tuple(r) == (host_of(u), path_of(u), param_of(u, "page")), u


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=400), st.integers(min_value=1, max_value=9))
def test_sequence_numbers_any_partitioning(spark, n, parts):
    from farebox.operators.relational import with_sequence
    seq = sorted(r.seq for r in with_sequence(spark.range(0, n, 1, parts)).collect())
    assert seq == list(range(1, n + 1))
