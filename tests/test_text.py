from pyspark.sql import functions as F

from topicpulse.functions.text import clean_text, fold_to_ascii, word_array

# Hand-worked cleaning cases: text and its tokens before stop-word removal.
TOKEN_CASES = [
    ("Forza ROMA! https://t.co/Ab12 @mario_9", ["forza", "roma"]),
    ("x y z gol", ["y", "gol"]),
    ("gol 2-1", ["gol", "2", "1"]),
    ("gol 2 a 1", ["gol", "a"]),
    ("l'Inter è più forte", ["l", "inter", "è", "più", "forte"]),
    ("#SerieA #serie_a", ["seriea", "serie_a"]),
    ("@mario:ciao gol", ["gol"]),
    ("http://t.co/abc", ["http", "t", "co", "abc"]),
    ("info@club.it", ["info", "it"]),
    ("caffè⚽top", ["caffè", "top"]),
    ("caffe\u0300 m²", ["caffe", "m²"]),
    ("gol &amp; assist", ["gol", "amp", "assist"]),
    ("", []),
]


def test_tokens_hand_worked(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "i int, text string")
    got = {r["i"]: r["w"] for r in df.select("i", word_array(F.col("text")).alias("w")).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, TOKEN_CASES[i][0]


def test_clean_text_keeps_padding(spark):
    df = spark.createDataFrame([("Forza ROMA! https://t.co/Ab12 @mario_9",), ("gol 2-1",), (None,)], "text string")
    got = [r[0] for r in df.select(clean_text(F.col("text"))).collect()]
    assert got == [" forza roma ", " gol 2 1 ", None]


def test_links_go_with_any_character_for_the_dot(spark):
    df = spark.createDataFrame([("https://tXco/abc gol",), ("https://t.co/abc gol",), ("https://t\nco/abc",)], "text string")
    assert [r[0] for r in df.select(word_array(F.col("text"))).collect()] == [["gol"], ["gol"], ["https", "t", "co", "abc"]]


def test_fold_to_ascii(spark):
    cases = [("caffè più città", "caffe piu citta"), ("Straße Æon œuvre…", "Strasse AEon oeuvre..."),
             ("ÀÉÎÕÜ çñ ø Ł", "AEIOU cn o L"), ("emoji ⚽ stays", "emoji ⚽ stays"), ("caffe\u0300", "caffe"), ("ǿ ǽ ǣ Ǽ đ ħ ŧ", "o ae ae AE d h t"), ("æ\u0301 ø\u0301 \u0301", "ae o \u0301"), ("ok \u2764\ufe0f", "ok \u2764\ufe0f")]
    df = spark.createDataFrame(cases, "a string, b string")
    for r in df.select(fold_to_ascii(F.col("a")).alias("got"), "b").collect():
        assert r["got"] == r["b"]


def test_word_sets_without_inlined_stop_list(spark, monkeypatch):
    from topicpulse.operators import words as w

    posts = spark.createDataFrame([("Sport", "il gol e il gol"), ("Sport", "rete gol"), ("Sport", "il")],
                                  "category string, text string")
    stop = spark.createDataFrame([("il",), ("e",)], "word string")
    inlined = sorted(r["words"] for r in w.distinct_word_arrays(posts, stop, ["category"]).collect())
    monkeypatch.setattr(w, "STOP_WORDS_INLINE_ROWS", 1)
    joined = sorted(r["words"] for r in w.distinct_word_arrays(posts, stop, ["category"]).collect())
    assert inlined == [[], ["gol"], ["gol", "rete"]]
    assert joined == inlined
