"""Corpus operators against brute-force versions, on small tables with odd rows."""

import base64
import gzip
import hashlib
import math
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from topicpulse.llm import exact, licences, near, packing, quality, repeats, tokens, toxicity, vectors, warc
from topicpulse.llm.arrays import slices
from topicpulse.llm.suffixes import common_prefixes, packed, suffix_array
from topicpulse.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name long, hash string, kept int, score string"


def invented_texts() -> list[str | None]:
    """Texts made up for the tests: copies, near copies, shared passages, nulls and a very long one."""
    random.seed(5)
    word = lambda: "".join(random.choice("abcdeéß漢") for _ in range(random.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    base, passage = prose(120), prose(40)
    near_copies = [" ".join([*base.split()[:k], "changed", *base.split()[k + 1:]]) for k in (5, 50, 90)]
    return [None, "", " ", "\t\n ", "a", "a b c", base, base, base.replace(" ", "  \t"), base.upper(), *near_copies, prose(60) + passage + prose(9),
            passage, "ab " * 300, "x" * 700, prose(30_000), "it's <|endoftext|> 'll\u0085 \n\n x", *(prose(30) for _ in range(20))]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(invented_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, "s", None if t is None else len(t), 1, "h", 2, "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def odd_ids(spark):
    """Rows without a doc_id and rows that repeat one."""
    return spark.createDataFrame([(None, "a b c d e"), (None, None), (3, "a b c d e"), (3, "a b c d e"), (3, "other")], "doc_id long, text string")


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.read_tokenizer()


def test_ids_equal_the_tokenizers_library(docs, texts, tokenizer, odd_ids):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_str(tokenizer)
    found = {r.doc_id: r for r in tokens.decode_ids(tokens.encode_texts(docs, tokenizer), tokenizer).collect()}
    for i, text in texts.items():
        assert np.frombuffer(found[i].ids, np.uint32).tolist() == reference.encode(text or "", add_special_tokens=False).ids
        assert found[i].decoded == (text or "")
    assert tokens.encode_texts(odd_ids, tokenizer).count() == 5


def test_sequences_are_full_and_gapless(docs, texts, tokenizer, nothing, odd_ids):
    capacity = 256
    ids = {r.doc_id: np.frombuffer(r.ids, np.uint32).tolist() + [0] for r in tokens.encode_texts(docs, tokenizer).collect()}
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer, capacity).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], np.uint32).tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for own in sequences.values():
        place = 0
        for offset, length in sorted(own):
            assert offset == place
            place += length
        assert place <= capacity
    for i, own in pieces.items():
        assert sum(length for *_, length in own) == len(ids[i]) and all(length == capacity for _, _, length in sorted(own)[1:])
    assert len(sequences) <= 1 + math.ceil(1.03 * sum(map(len, ids.values())) / capacity)
    assert packing.pack_documents(nothing, tokenizer).count() == 0
    assert packing.pack_documents(odd_ids, tokenizer).count() == 5


def test_two_pieces_over_a_third_share_a_sequence():
    runs = packing.plan_sequences({1200: 3, 800: 3, 48: 4, 1: 100}, 2048)
    assert len({s for _, _, _, s, _ in runs}) <= 4 and max(s for *_, s, _ in runs) <= 3


def test_exact_duplicates(docs, texts, nothing, odd_ids):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact.exact_duplicates(docs).collect()} == expected
    assert exact.exact_duplicates(nothing).count() == 0
    assert sorted(r.kept for r in exact.exact_duplicates(odd_ids).collect()) == [False, False, True, True, True]


def test_common_texts_get_one_identity(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same " * 2000).otherwise(F.col("id").cast("string")).alias("text"))
    found = exact.exact_duplicates(rows)
    assert found.where("kept").count() == 2001 and found.where("keep_id = 0 and group_size = 1000").count() == 1000


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def test_near_duplicates(docs, texts, nothing, odd_ids):
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: tuple(r[1:]) for r in near.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}
    assert near.near_duplicates(nothing).count() == 0
    assert near.near_duplicates(odd_ids).count() == 5


def test_links_between_texts_around_a_common_one(spark):
    """Texts made up from one, with few to many changed words or cut short: every link between two components is among the pairs."""
    random.seed(3)
    base, texts = [f"w{i}" for i in range(90)], {}
    for i in range(150):
        own = [random.choice("xyz") + str(k) if random.random() < random.choice((0, 0.02, 0.1)) else w for k, w in enumerate(base)]
        texts[i] = " ".join(own[:random.choice((90, 90, 80, 72, 60))])
    sets = {i: shingles(t) for i, t in texts.items()}
    links = {(i, j) for i in sets for j in sets if i < j and i % 7 != j % 7 and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    members = spark.createDataFrame([(i, len(s), i % 7) for i, s in sets.items()], "doc long, n_shingles long, component long")
    pairs = near.likely_pairs(members, near.full_sets(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert len(links) > 100
    assert links <= {tuple(r) for r in pairs.collect()}


def test_suffix_order_and_common_prefixes():
    draw = np.random.default_rng(0)
    for _ in range(60):
        parts = [draw.integers(1, 4, draw.integers(1, 40)) for _ in range(4)]
        symbols = np.concatenate([np.append(x, 0) for x in parts]).astype(np.uint16)
        order = suffix_array(symbols, packed(symbols), 21)
        starts = [symbols[i:i + 21].tolist() for i in order]
        starts = [s[:s.index(0) + 1] if 0 in s else s for s in starts]
        assert sorted(order) == list(range(len(symbols))) and starts == sorted(starts)
        shared = common_prefixes(order, packed(symbols), 21)
        for a, b, n in zip(starts, starts[1:], shared[1:]):
            assert n >= len(os.path.commonprefix([a, b])) and (0 in a + b or n == len(os.path.commonprefix([a, b])))


def test_repeated_passages(docs, texts, nothing, odd_ids):
    seen, expected = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        spans = int(np.diff(np.concatenate([[0], gone.astype(int)])).clip(0).sum())
        expected[i] = (len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes())
    assert {r.doc_id: (*r[1:4], bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()} == expected
    assert repeats.remove_repeats(nothing).count() == 0
    assert repeats.remove_repeats(odd_ids).count() == 5


def test_archives_round_trip(spark, texts, nothing):
    pages = spark.createDataFrame([(i, f"http://a/{i} b", t) for i, t in texts.items()], "page_id long, url string, html string").repartition(3)
    folder = new_run_dir(spark, "test")
    warc.write_archives(pages, f"{folder}/streams")
    index = warc.split_members(spark, f"{folder}/streams", f"{folder}/members")
    last = {t or "": i for i, t in texts.items()}
    records = warc.read_records(index).collect()
    assert len(records) == len(texts)
    for r in records:
        payload = (texts[r.page_id] or "").encode()
        first = last[payload.decode()]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
        assert r.payload is None or bytes(r.payload) == payload
    place = index.first()
    data = open(place.archive.removeprefix("file:"), "rb").read()
    assert gzip.decompress(data[place.offset:place.offset + place.length]).startswith(b"WARC/1.1\r\n")


def test_records_of_streams_with_several_members():
    record = b"WARC/1.1\r\nContent-Length: 5\r\n\r\nab\r\nc"
    data = gzip.compress(record + b"\r\n\r\n" + record[:10]) + gzip.compress(record[10:] + b"\r\n\r\n")
    for size in (1, 7, 10_000):
        assert list(warc.inflated_records(data[i:i + size] for i in range(0, len(data), size))) == [record, record]


def test_embedding_groups_are_found(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(150, 64))
    data = np.concatenate([base, base[:100] + draw.normal(size=(100, 64)) * 0.3, base[:5]])
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    label = np.arange(len(data)) % 150 % 3
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    rows = [(i, v.tolist(), int(label[i])) for i, v in enumerate(data)]
    odd = [(900, None, 1), (901, [0.0] * 64, 1), (902, [float("nan")] * 64, 1), (903, [None, 1.0], 1), (904, data[0].tolist(), None), (905, [], 1), (None, [1.0], 1)]
    found = vectors.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).toPandas().set_index("vec_id")
    assert len(found) == len(rows) + len(odd) and (found.n_links[[900, 901, 902, 903, 904, 905]] == 0).all()
    assert (found.n_links[range(len(data))].to_numpy() <= links.sum(1)).all()
    assert found.n_links.sum() >= 0.95 * links.sum() > 100


@pytest.mark.parametrize("size", [3, 16, 64])
def test_close_vectors_share_a_filter(spark, size):
    """Pairs just above the least cosine, each with a label of its own."""
    draw = np.random.default_rng(size)
    one, other = draw.normal(size=(2, 1000, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(1, keepdims=True) * one
    other = 0.931 * one + math.sqrt(1 - 0.931 ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    rows = [(i, v.tolist(), i % 1000) for i, v in enumerate(np.concatenate([one, other]))]
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert found.where("n_links = 1 and component_id = vec_id % 1000").count() == 2000


@pytest.mark.parametrize("scorer", [toxicity, quality])
def test_classifiers_on_unseen_texts(spark, nothing, scorer):
    """Texts made up for the test: those labelled 1 hold one of a few invented words."""
    random.seed(2)
    plain = lambda: [random.choice("omi tar velu sen kado riba lun pesti gora min".split()) for _ in range(random.randint(5, 60))]
    rows = []
    for i in range(1200):
        words = plain()
        if i % 3 == 0:
            words[random.randrange(len(words))] = random.choice(["zqxwork", "blorgh"])
            words.append("blorgh")
        rows.append((i, " ".join(words), None, int(i % 3 == 0)))
    rows = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, label int")
    model = scorer.fit(rows, rows.select("doc_id", "label").where("doc_id < 900"), "label")
    found = scorer.score_texts(rows, model).join(rows.select("doc_id", "label"), "doc_id").where("doc_id >= 900")
    assert found.where("(score >= 0.3) = (label = 1)").count() >= 0.93 * found.count()
    assert scorer.score_texts(nothing, model).count() == 0
    untaught = scorer.fit(nothing, nothing.selectExpr("doc_id", "kept as label"), "label")
    assert {r.score for r in scorer.score_texts(rows, untaught).select("score").distinct().collect()} == {0.5}


def test_licences(spark):
    rows = [(1, "Copyright (c) 2020 A. Writer\n\n" + licences.MIT.upper().replace("\n", " ")), (2, "Some text\nLicenced under the Apache Licence - version 2.0\nmore"),
            (3, "the licence"), (4, None), (5, "")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_digests(spark)).collect()
    assert {(r.doc_id, r.licence, r.whole_text) for r in found} == {(1, "MIT", True), (2, "Apache-2.0", False)}


def test_whole_licence_texts(spark):
    """Whole licences as people hand them on: with holders made up for the test, other line breaks, numbering and addresses."""
    text = dict(licences.whole_licences()[::-1])
    bsd = text["BSD-3-Clause"].replace("the copyright holder nor", "Example Works, Inc. nor").replace("3. ", "* ").replace(
        "THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "EXAMPLE WORKS").replace("1. ", "* ").replace("2. ", "* ")
    rows = [("Apache-2.0", text["Apache-2.0"]), ("Apache-2.0", text["Apache-2.0"].split("APPENDIX")[0]), ("MPL-2.0", " ".join(text["MPL-2.0"].split())),
            ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Example Works\nAll rights reserved.\n\n" + bsd),
            ("BSD-2-Clause", text["BSD-2-Clause"]), ("GPL-3.0", text["GPL-3.0"].replace("https:", "http:")),
            ("GPL-2.0", text["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA  02111-1307"))]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    found = licences.find_licences(docs, licences.known_digests(spark)).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(i, name) for i, (name, _) in enumerate(rows)}


def test_pipeline_stages_on_odd_rows(spark, docs, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        left = stage(spark, docs, tables)
        assert left.dtypes == docs.dtypes and 0 < left.count() <= docs.count()
    assert corpus_pipeline.run(spark, tables).count() > 100


def test_pipeline_compares_runs_of_five_words(spark):
    """Of 45 different words one is changed: that leaves 38 of 46 runs of four words in common, but 36 of 46 runs of five."""
    words = [f"w{i}" for i in range(45)]
    rows = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words[:22], "changed", *words[23:]])), (3, " ".join(["changed", *words[1:]]))],
                                 "doc_id long, text string")
    assert near.near_duplicates(rows).where("kept").count() == 1
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, rows, "").collect()} == {1, 2}


def test_exact_stage_keeps_one_of_equal_rows(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "other"), (2, "a  b"), (None, "c"), (None, "c"), (3, None), (4, "")], "doc_id long, text string")
    left = corpus_pipeline.drop_exact_duplicates(spark, rows, "").collect()
    assert sorted(map(str, left)) == sorted(map(str, rows.where("text in ('a b', 'other', 'c') or doc_id = 3").distinct().collect()))


def test_cuts_lose_broken_characters_only(spark):
    texts = {"plain": "plain".encode(), "own \uFFFD stays": "own \uFFFD stays".encode(), "\0": b"\0", "\x001\x000": b"\x001\x000", "a\uFFFDb": b"a\xef\xbf\xbd\xa9\xc3b"}
    rows = spark.createDataFrame([(k, bytearray(v)) for k, v in texts.items()], "want string, text binary")
    assert all(r.got == r.want for r in rows.select("want", corpus_pipeline.without_broken_characters(F.col("text").cast("string")).alias("got")).collect())


def test_slices_cover_all_rows():
    import pyarrow as pa

    column = pa.array(["skipped", "ab", None, "", "é" * 50, "c"]).slice(1)
    assert [(row, bytes(data[a:b]).decode()) for start, data, offsets in slices(column, 10)
            for row, (a, b) in enumerate(zip(offsets, offsets[1:]), start)] == [(0, "ab"), (1, ""), (2, ""), (3, "é" * 50), (4, "c")]


def test_filters_are_all_that_a_vector_exceeds():
    """List decoding against the products with every direction; vectors near none keep their nearest."""
    draw = np.random.default_rng(4)
    data = draw.normal(size=(20, 24))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    want = set()
    for number, (rotation, (a, b, c)) in enumerate(vectors.codes(24)):
        x, y, z = np.split(data @ rotation, 3, axis=1)
        score = (x @ a.T)[:, :, None, None] + (y @ b.T)[:, None, :, None] + (z @ c.T)[:, None, None, :]
        cap = np.minimum(vectors.CAP * math.sqrt(3 / 24), vectors.NEAR * score.max((1, 2, 3)))
        for row, i, j, k in np.argwhere(score >= cap[:, None, None, None]).tolist():
            want.add((row, ((i * vectors.WORDS + j) * vectors.WORDS + k) * vectors.CODES + number))
    row, filters = vectors.list_decode(data)
    assert set(zip(row.tolist(), filters.tolist())) == want and len(row) == len(want)
    assert len(set(row.tolist())) == 20


def test_ngrams_are_characters(spark):
    """N-gram counts and log-count ratios against strings cut in Python, in several scripts."""
    texts = [("Привет мир", 1), ("привет, МИР", 0), ("你好世界你好", 1), ("naïve \U0001F600 ok", 0), ("ab", 1), ("", 0), (None, 1)]
    grams = [{t[i:i + n] for n in toxicity.SIZES for i in range(len(t) - n + 1)} for t in ((text or "").lower() for text, _ in texts)]
    want = sorted((sum(g in own and label == 1 for own, (_, label) in zip(grams, texts)),
                   sum(g in own and label == 0 for own, (_, label) in zip(grams, texts))) for g in set().union(*grams))
    counts = toxicity.feature_counts(spark.createDataFrame(texts, "text string, label int"))
    assert sorted((r.toxic, r.other) for r in counts.collect()) == want
    for r in toxicity.surest_ratios(counts, 4, 3).join(counts, "bucket").collect():
        assert math.isclose(r.ratio, math.log((r.toxic + 1) / 6) - math.log((r.other + 1) / 5))


def test_quality_scores_sum_over_pairs():
    """The linear-time score against a sum over all pairs of different words and measures."""
    draw = np.random.default_rng(5)
    batch = pa.RecordBatch.from_pydict({"text": ["lun sen lun lun tar", "", None, "kado"]})
    _, buckets, counts, measured = next(quality.features(batch, ()))
    assert counts.tolist() == [3, 0, 0, 1]
    size = quality.WORD_BUCKETS + measured.shape[1]
    model = quality.Model(0.1, draw.normal(size=size).astype(np.float32), draw.normal(size=(size, quality.FACTORS)).astype(np.float32),
                          np.zeros(measured.shape[1]), np.ones(measured.shape[1]))
    found = quality.raw_scores(model, buckets, counts, measured)[0]
    for row, own in enumerate(np.split(buckets, np.cumsum(counts)[:-1])):
        at = [*own.tolist(), *range(quality.WORD_BUCKETS, size)]
        value = [1 / math.sqrt(max(1, len(own)))] * len(own) + np.clip(measured[row], -5, 5).tolist()
        pairs = sum(value[i] * value[j] * float(model.factors[at[i]] @ model.factors[at[j]]) for i in range(len(at)) for j in range(i))
        assert math.isclose(found[row], 0.1 + sum(v * model.weights[i] for v, i in zip(value, at)) + pairs, rel_tol=1e-3, abs_tol=1e-3)
