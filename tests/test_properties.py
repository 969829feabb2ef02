"""Property checks: tokens agree with Python's regex; splits are exact for any class sizes."""

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lotline.operators import sampling as sm
from lotline.operators import text_features as tf

# Characters whose Unicode properties agree across the JVM and Python versions in use.
ALPHABET = st.sampled_from(list("abcXYZ019_ -!?.,;:'\"\n\t") + list("éüñçÀÉÎõ½²") + list("ΣσςДжб東京") + [" "])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=30))
def test_tokens_agree_with_python(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "uid long, description string")
    got = {r.uid: r.tokens for r in tf.token_lists(df).collect()}
    for i, t in enumerate(texts):
        assert got[i] == regex.findall(r"[\p{L}\p{N}_]+", t.lower())


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=40), min_size=1, max_size=5))
def test_split_quotas_for_any_class_sizes(spark, sizes):
    rows = [(i * 1000 + j, f"c{i}") for i, n in enumerate(sizes) for j in range(n)]
    if not rows:
        return
    df = spark.createDataFrame(rows, "uid long, label string")
    classes = [f"c{i}" for i in range(len(sizes))]
    out = sm.stratified_split(df, "label", classes=classes)
    quotas = sm.test_quotas({c: n for c, n in zip(classes, sizes) if n})
    got = {}
    for r in out.groupBy("label", "split").count().collect():
        got[(r.label, r.split)] = r["count"]
    for c, n in zip(classes, sizes):
        if n:
            assert got.get((c, "test"), 0) == quotas[c]
            assert got.get((c, "test"), 0) + got.get((c, "train"), 0) == n
    assert out.select("uid").distinct().count() == len(rows)
