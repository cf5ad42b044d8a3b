import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from branchpulse.functions.text import clean_text, tokens

STOP = ["the", "is", "a", "not", "don", "it"]
ALPHABET = (string.ascii_letters + string.digits + string.punctuation + " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0"
            "   　" + "éèàçÉÀßøÆ" + "αβΓΣσς" + "مرحبا" + "«»’“”…" + "😀👍")
WORDS = st.sampled_from(["the", "The", "IS", "not", "don't", "it's", "good", "Bad!", "a", "ok,ok"])


def reference_clean(text):
    """Plain-Python statement of the cleaning rule."""
    if text is None or text == "":
        return "Avis non disponible"
    lowered = text.lower().translate(str.maketrans("", "", string.punctuation))
    return " ".join(w for w in lowered.split() if w not in STOP)


texts = st.lists(st.one_of(st.text(alphabet=ALPHABET, max_size=40),
                           st.lists(WORDS, max_size=8).map(" ".join)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=texts)
def test_cleaning_matches_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    out = {r["i"]: (r["c"], r["k"]) for r in
           df.select("i", clean_text("t", STOP).alias("c")).select("i", "c", tokens("c").alias("k")).collect()}
    for i, t in enumerate(batch):
        want = reference_clean(t)
        assert out[i][0] == want, (t, out[i][0], want)
        assert out[i][1] == want.lower().split(), t
