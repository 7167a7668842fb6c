"""Each corpus operator against a plain version of what it computes, odd rows included."""

import base64
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cadastra.llm import (chat, compression, decontamination, kneser_ney, languages, packing, resampling, shingle_join,
                          token_files, toxicity)
from cadastra.llm.packed import pack
from cadastra.llm.queries import tokenizer
from cadastra.llm.tokens import MARK, TextEncoder
from cadastra.llm.words import split
from tests.llm.data import INSULTS, ODD, SCHEMA, corpus, words

WORD = r"[^\x20\x09-\x0D]+"
CAPITALS = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(corpus(1, 240) + ODD, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_conversations_are_read_back_exactly(spark):
    # Made-up turns full of control strings.
    rng = random.Random(2)
    parts = ["\\", "### ", "</turn>", ": ", "a", "é", "\n", "</turn", " "]
    rows = [(c, t, rng.choice(["assistant", "user", None, "a: b"]), rng.choice([None, "".join(rng.choices(parts, k=7))]), 1)
            for c in range(80) for t in range(rng.randint(1, 6))]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, formatted int")
    found = sorted(chat.format_conversations(turns).collect())
    own = {r["conversation"]: list(chat.parse(r["formatted"])) for r in found}
    assert own == {c: [(r or "", x or "") for k, _, r, x, _ in rows if k == c] for c in {r[0] for r in rows}}
    for r in found:
        data = r["formatted"].encode()
        spoken = [chat.unescape(data[s:s + n].decode(), chat.CONTROLS) for s, n in r["loss"]]
        assert spoken == [x for role, x in own[r["conversation"]] if role == "assistant"]
    digests = chat.digest_conversations(chat.format_conversations(turns)).collect()
    assert sum(r["n_turns"] for r in digests) == len(rows)


def test_a_huge_conversation_continues_in_pieces(monkeypatch):
    monkeypatch.setattr(chat, "HELD", 10_000)
    rows = [{"conversation": 1, "role": "user", "text": "x" * 100}] * 9000 + [{"conversation": 2, "role": "user", "text": "y"}]
    found = [r for b in chat._format_all(iter([pa.RecordBatch.from_pylist(rows)])) for r in b.to_pylist()]
    assert [r["piece"] for r in found] == [*range(len(found) - 1), 0] and len(found) > 2
    assert sum(len(list(chat.parse(r["formatted"]))) for r in found) == 9001


def test_counts_of_words_lines_and_repeats(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(["a", "b", " ", " ", "\n", "#", "\t", "é"], k=rng.randint(0, 90))) for _ in range(300)]
    rows = [(k, x, "en") for k, x in enumerate(texts)] + ODD
    found = {r["doc_id"]: r for r in compression.judge_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    for key, text, _ in rows:
        own, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
        runs = Counter(tuple(own[k:k + 5]) for k in range(len(own) - 4))
        again = {j for k in range(len(own) - 4) if runs[tuple(own[k:k + 5])] > 1 for j in range(k, k + 5)}
        row = found[key]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(own), sum(map(len, own)), (text or "").count("#"), len(lines) - len(set(lines)), len(again))
        assert row["base_failed"] == (len(own) < 10 or 100 * len(again) > 20 * len(own))


def test_compression_bands_keep_prose_and_reject_noise(spark):
    rng = random.Random(4)
    prose = [" ".join(words(rng, "en", n)) for n in (12, 60, 900, 9000)]
    noise = ["".join(chr(rng.randrange(0x4E00, 0x9000)) + " " * (k % 9 == 0) for k in range(4000)),
             " ".join(x for x in words(rng, "en", 60) for _ in range(60))]
    rows = spark.createDataFrame(list(enumerate(prose + noise)), "doc_id int, text string")
    kept = {r["doc_id"]: r["kept"] for r in compression.judge_texts(rows).collect()}
    assert [kept[k] for k in range(6)] == [True] * 4 + [False] * 2


def test_short_encoded_texts_are_told_from_prose():
    rng = random.Random(15)
    for size in (300, 450, 600, 900, 1400, 2000):
        # Made-up random data in base64, cut into words.
        noise = [re.sub("(.{12})", r"\1 ", base64.b64encode(rng.randbytes(size)).decode())[:size] for _ in range(50)]
        prose = [" ".join(words(rng, lang, size))[:size] for lang in ("en", "es", "de") for _ in range(20)]
        fine = compression.measure(pa.array(noise + prose, pa.large_string()))["in_band"]
        assert not fine[:50].any() and fine[50:].all()


def test_languages_of_unseen_and_mixed_texts(spark, documents, nothing):
    model = languages.train(documents)
    rng = random.Random(5)
    mixed = " ".join(words(rng, "de", 200) + words(rng, "en", 60))
    fresh = corpus(6, 90) + [(500, mixed, "de")]
    rows = spark.createDataFrame(fresh + ODD, SCHEMA).withColumnRenamed("lang", "score")
    found = {r["doc_id"]: r for r in languages.identify(rows, model).collect()}
    assert sum(found[k]["lang_pred"] == lang for k, _, lang in fresh) >= 0.97 * len(fresh)
    assert 0.6 < found[500]["score"] < 0.9
    assert all((found[k]["lang_pred"], found[k]["score"]) == ("und", 0) for k in (9000, 9001, 9002, 9003))
    assert {r["lang_pred"] for r in languages.identify(documents, languages.train(nothing)).collect()} == {"und"}


def test_a_text_has_as_many_languages_as_it_needs():
    rng = random.Random(16)
    names = ["a", "b", "c", "d", "e", "f"]
    letters = dict(zip(names, ["abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx"]))
    # Made-up languages, each with letters of its own.
    own = {n: ["".join(rng.choices(letters[n], k=5)) for _ in range(400)] for n in names}
    counts = np.zeros((languages.BUCKETS, len(names)))
    for k, n in enumerate(names):
        bucket, _ = languages.trigrams(split(pa.array([" ".join(own[n])], pa.large_string())))
        counts[:, k] = np.bincount(bucket, minlength=languages.BUCKETS)
    texts = [" ".join(w for n in names[:many] for w in own[n][:60 if n == "a" else 30]) for many in range(1, 7)]
    share, *_ = languages.LanguageModel(names, counts).mixture(pa.array(texts, pa.large_string()))
    assert ((share > 0.01).sum(axis=1) == range(1, 7)).all()
    assert np.allclose(share[:, 0], [60 / (30 + 30 * many) for many in range(1, 7)], atol=0.02)


def test_language_model_counts_and_probabilities(spark, documents, nothing):
    model = kneser_ney.train(documents)
    texts = [(r["text"] or "").translate(CAPITALS) for r in documents.collect()]
    counts = Counter(w for x in texts for w in [*re.findall(WORD, x), None])
    assert (model.tokens, model.vocabulary) == (sum(counts.values()), len(counts))
    known = [w for w in counts if w]
    first = known[0]
    scored = model.score(pa.array([first, *(f"{first} {w}" for w in known), f"{first} not-a-word"], pa.large_string()))
    ends = model.score(pa.array(["", *known, "not-a-word"], pa.large_string()))
    assert (scored["score"] < 0).all() and scored["n_known"][-1] == 2 and ends["n_tokens"][0] == 1
    rows = {r["doc_id"]: r for r in kneser_ney.score_texts(documents, model).collect()}
    assert sum(r["score"] for r in rows.values()) > sum(r["base_score"] for r in rows.values())
    assert rows[9000]["n_tokens"] == 1
    assert kneser_ney.train(nothing).score(pa.array(["a b"], pa.large_string()))["n_known"][0] == 0


def test_toxic_texts_are_found_beyond_the_labels(spark, nothing):
    rng = random.Random(7)
    rows = []
    for key, text, lang in corpus(8, 900):
        own = text.split()
        if key % 5 == 0:
            for insult in rng.sample(INSULTS, 2):
                own.insert(rng.randrange(len(own)), insult)
        rows.append((key, " ".join(own), lang))
    table = spark.createDataFrame(rows + ODD, SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(600)], "doc_id bigint, toxic int")
    found = {r["doc_id"]: r for r in toxicity.score_texts(table, toxicity.train(table, labels)).collect()}
    assert all(found[k]["predicted"] == int(k % 5 == 0) for k in range(600, 900))
    assert not any(found[k]["predicted"] for k, _, _ in ODD)
    none = toxicity.train(nothing, labels)
    assert {r["predicted"] for r in toxicity.score_texts(table, none).collect()} == {0}


def test_wrong_labels_are_outvoted():
    # Made-up votes: each of 12 words stands in a fifth of the toxic texts and in one of a hundred others.
    rng = np.random.default_rng(9)
    truth = rng.random(8000) < 0.15
    votes = (rng.random((8000, 12)) < np.where(truth, 0.2, 0.01)[:, None]).astype(np.float32)
    learned, own = slice(0, 4000), np.hstack([votes[4000:], np.ones((4000, 1))])
    given = (truth ^ (rng.random(8000) < 0.1))[learned].astype(float)
    posterior = toxicity.label_model(votes[learned], given)
    assert ((posterior > 0.5) != truth[learned]).sum() < 0.6 * (given != truth[learned]).sum()
    wrong = [((own @ toxicity.fit_linear(votes[learned], labels) > np.log(0.7 / 0.3)) != truth[4000:]).sum()
             for labels in (posterior, given)]
    assert wrong[0] < 0.9 * wrong[1]


def test_whole_texts_encode_as_by_the_tokenizer():
    odd = ["", " a  b", "x \t y ", "it's <|endoftext|> ok", "\n\n a\nb", "é ́x \x1c y", "ΑΣ ΑΣΣ a", "a  b  c"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = TextEncoder(tokenizer(name), remembered=3)
        texts = [x[1] for x in corpus(9, 40)]
        encoder.encode(pa.array(texts[:30], pa.large_string()))  # all of it is forgotten at the next call
        texts += odd
        ids, bounds = encoder.encode(pa.array(texts, pa.large_string()))
        assert encoder.encode(pa.array(texts[::-1], pa.large_string()))[1][-1] == len(ids)
        for k, text in enumerate(texts):
            assert ids[bounds[k]:bounds[k + 1]].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_pieces_cover_every_token_once(documents, nothing):
    pieces = packing.pack(packing.cut_texts(documents, tokenizer("word_bpe_49k.json"), with_ids=True)).collect()
    by_doc, by_sequence = {}, {}
    for r in pieces:
        by_doc.setdefault(r["doc_id"], []).append((r["start"], r["length"], r["doc_tokens"]))
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert len(r["ids"]) == r["length"] and r["ids_crc32"] == token_files.checksum(np.array(r["ids"]))
    assert len(by_doc) == documents.count()
    for own, total in [(v, v[0][2]) for v in by_doc.values()] + [(v, None) for v in by_sequence.values()]:
        ends = [0, *np.cumsum([x[1] for x in sorted(own)])]
        assert [x[0] for x in sorted(own)] == ends[:-1] and ends[-1] <= (total or 4096)
    assert sum(r["length"] for r in pieces) > 0.9 * 4096 * len(by_sequence)
    assert packing.pack(packing.cut_texts(nothing, tokenizer("word_bpe_49k.json"))).count() == 0


def test_edited_benchmark_passages_are_found(spark, documents, nothing):
    rng = random.Random(10)
    items = [(k, " ".join(words(rng, "en", rng.randint(12, 70)))) for k in range(60)]
    rows = []
    for key, item in items:
        own = item.split()
        for _ in range(len(own) // 6):
            own[rng.randrange(len(own))] = "changed"
        rows.append((key, " ".join(words(rng, "es", 40) + own + words(rng, "es", 40)), "es"))
    benchmark = spark.createDataFrame([*items, (99, None), (100, "too short")], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert found <= {(k, k) for k, _ in items} and len(found) >= 57
    assert decontamination.find_items(documents, benchmark).count() == 0
    assert decontamination.find_items(documents, benchmark.limit(0)).count() == 0
    assert decontamination.find_items(nothing, benchmark).count() == 0


def test_short_items_and_scripts_without_blanks_are_found():
    chinese = "床前明月光疑是地上霜举头望明月低头思故乡"
    items = decontamination.Items([10, 11, 12, 13, 14], [chinese, "Who wrote it?", "สวัสดีครับ", "who wrote it", " ?! "], 8)
    texts = ["", f"他说：{chinese}。", f"a {chinese.replace('霜', '雪')} b", "I asked who wrote it, and who wrote it first", "who never wrote it",
             "เขาพูดว่าสวัสดีครับ", "床前明月光", "who wrote", "it"]
    found = [(row, items.keys[item], start, edits) for row, item, start, edits in items.find(pa.array(texts, pa.large_string()))]
    assert sorted(found) == [(1, 10, 3, 0), (2, 10, 1, 1), (3, 11, 2, 0), (3, 13, 2, 0), (5, 12, 9, 0)]


def test_pairs_to_compare_grow_with_the_groups_not_their_square():
    a, b = np.triu_indices(300, 1)
    pairs = {"a": a, "b": b, "x": a, "y": b, "more": np.zeros(len(a), bool)}
    few = shingle_join._fewest(pairs, 2)
    assert len(few["a"]) <= 3 * 300 and few["more"].all()
    assert not shingle_join.joined(few["x"], few["y"], 300).any()  # all hang together
    every = shingle_join._fewest(pairs, 299)
    assert len(every["a"]) == len(a) and not every["more"].any()


@pytest.mark.parametrize("tried, piece", [(1, shingle_join.PIECE), (shingle_join.TRIED, shingle_join.PIECE), (1, 3)])
def test_groups_of_near_duplicates_match_all_pairs(spark, nothing, monkeypatch, tried, piece):
    monkeypatch.setattr(shingle_join, "TRIED", tried)
    monkeypatch.setattr(shingle_join, "PIECE", piece)
    monkeypatch.setattr(shingle_join, "MORE", 2)
    rng = random.Random(11)
    rows = corpus(12, 150)
    for key, text, lang in rows[:60]:  # copies with more and more changes
        for copy in range(4):
            own = text.split()
            for _ in range(copy):
                own[rng.randrange(len(own))] = "changed"
            rows.append((1000 + 10 * key + copy, " ".join(own).upper() if copy == 0 else " ".join(own), lang))
    rows += ODD
    sets = {}
    for key, text, _ in rows:
        own = re.findall(WORD, (text or "").translate(CAPITALS))
        sets[key] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = shingle_join.link_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(s), group[k]) for k, s in sets.items()}
    assert shingle_join.link_texts(nothing).count() == 0


def test_no_task_compares_a_whole_large_block(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "PIECE", 20)
    keys = np.arange(1, 41, dtype=np.uint64) << np.uint64(40)
    bits = shingle_join.signatures(keys, np.array([0, 40]))[0]
    nodes = spark.createDataFrame([(k, 40, bytearray(bits)) for k in range(400)], "node bigint, n bigint, bits binary")
    # All sets but one are in a group already.
    blocks = spark.createDataFrame([(7, k, min(k, 1), 400) for k in range(400)], "shingle bigint, node bigint, component bigint, many bigint")
    rows = shingle_join._in_pieces(blocks, nodes).collect()
    sizes = Counter(r["part"] for r in rows)
    assert max(sizes.values()) < 60 and len(rows) < 1000
    alone = {r["part"] for r in rows if r["node"] == 0}
    assert {r["node"] for r in rows if r["part"] in alone} == set(range(400))


def test_each_shard_of_shingles_has_a_task_of_its_own(spark):
    sets, steps, leads = np.array([7, 8], np.uint64), np.full(2, 40, np.uint8), np.ones(2, bool)
    rows = [(k, bytearray(pack(np.full(2, k + 1, np.uint64), sets, steps, leads))) for k in range(16)]
    found = shingle_join._by_shingle(spark.createDataFrame(rows, "shard int, packed binary"), 16)
    tasks = found.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert [r["count"] for r in tasks] == [2] * 16


def test_sets_that_share_a_passage_are_told_apart_by_short_signatures(monkeypatch):
    rng = np.random.default_rng(5)
    passage, near = rng.integers(0, 1 << 63, 80), rng.integers(0, 1 << 63, 60)
    sets = [np.unique(np.concatenate([passage, near[:57] if k % 20 == 0 else near[:0], rng.integers(0, 1 << 63, 3 if k % 20 == 0 else 60)]))
            for k in range(200)] + [np.zeros(1, np.int64), rng.integers(0, 1 << 63, 20_000)]
    keys, bounds = np.concatenate(sets).astype(np.uint64), np.append(0, np.cumsum([len(x) for x in sets]))
    bits = np.stack([np.frombuffer(shingle_join.zstandard.decompress(x), np.uint64) for x in shingle_join.signatures(keys, bounds)])
    levels = shingle_join.build_tree(np.zeros(len(sets), np.int64), np.diff(bounds), bits, np.arange(len(sets)))
    compared, alike = [], shingle_join.alike

    def counted(level, a, b):
        compared.append(len(a) if level is levels[0] else 0)
        return alike(level, a, b)

    monkeypatch.setattr(shingle_join, "alike", counted)
    found = {(min(p), max(p)) for a, b in shingle_join.traverse(levels) for p in zip(a.tolist(), b.tolist())}
    assert found == {(a, b) for b in range(0, 200, 20) for a in range(0, b, 20)}
    assert sum(compared) < 1000  # of 20,503 pairs


def test_few_pairs_of_two_groups_come_first():
    new = {"a": np.array([1, 1, 2, 3, 9]), "b": np.array([5, 5, 5, 6, 10]), "x": np.array([1, 1, 1, 1, 9]),
           "y": np.array([5, 5, 5, 5, 10]), "more": np.zeros(5, bool)}
    few = shingle_join._fewest(new, 2)
    assert few["x"].tolist() == [1, 1, 9] and few["more"].tolist() == [True, True, False]
    every = shingle_join._fewest(new, 3)
    assert set(zip(every["a"].tolist(), every["b"].tolist())) == {(1, 5), (2, 5), (3, 6), (9, 10)} and not every["more"].any()


def test_token_files_give_every_text_back(documents, nothing, monkeypatch):
    path = tokenizer("byte_bpe_50k.json")
    rows = token_files.read_checksums(token_files.write_tokens(documents, path, length=64)).orderBy("doc_id").collect()
    encoder, start = TextEncoder(path), 0
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    assert [r["doc_id"] for r in rows] == sorted(texts)
    for r in rows:
        ids = np.array([*encoder.tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 0])
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), token_files.checksum(ids))
        start += len(ids)
    file = token_files.TokenFile(rows[0]["file"])
    ids, mask = file.sequence(0)
    assert len(ids) == len(mask) == 64 and ids.to_numpy().tolist() == file.tokens(0, 64).tolist()
    assert token_files.write_tokens(nothing, path).count() == 0


def test_resampling_draws_the_share_and_prefers_good_texts(spark, nothing):
    rng = random.Random(13)
    rows = corpus(14, 400)
    rows += [(1000 + k, " ".join(f"{w}***" for w in words(rng, "en", 50)), "en") for k in range(40)] + ODD
    good = spark.createDataFrame([(k,) for k in range(200)], "doc_id bigint")
    found = {r["doc_id"]: r["sampled"] for r in resampling.resample(spark.createDataFrame(rows, SCHEMA), good, share=0.9).collect()}
    assert len(found) == len(rows) and sum(found.values()) == round(0.9 * len(rows))
    assert not any(found[1000 + k] for k in range(40))
    assert resampling.resample(nothing, good, share=0.9).count() == 0


def test_resampling_returns_repeated_rows_once(spark):
    rows = [(None, "the same text", "en")] * 10 + [(1, "the same text", "en")] * 10 + [(k, f"text {k}", "en") for k in range(2, 12)]
    found = resampling.resample(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.range(2, 5).toDF("doc_id"), share=0.5).collect()
    assert len(found) == 30 and sum(r["sampled"] for r in found) == 15
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r[0]) for r in rows)


def test_plain_weights_are_log_ratios(spark):
    rows = [(k, "good words here" if k % 2 else "other words there", "en") for k in range(8)]
    found = {r["doc_id"]: r["log_weight"] for r in resampling.resample(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1,), (3,)], "doc_id int"), share=0.5, evening=0).collect()}

    def shares(texts):
        counts = Counter(x for text in texts for x in (*text.split(), *zip(text.split(), text.split()[1:])))
        return {x: (n + 0.5) / (sum(counts.values()) + resampling.BUCKETS / 2) for x, n in counts.items()}

    target, every = shares([rows[1][1], rows[3][1]]), shares(r[1] for r in rows)
    expected = sum(np.log(target[x] / every[x]) for x in target)
    assert abs(found[1] - expected) < 1e-9 and found[0] < found[1]


def test_voters_that_agree_on_something_else_do_not_replace_the_labels():
    """Made-up votes: 20 voters know the positive rows, 200 others a larger group that holds many of them."""
    draw = np.random.default_rng(3)
    positive = draw.random(3000) < 0.1
    other = draw.random(3000) < np.where(positive, 0.6, 0.3)
    votes = np.hstack([draw.random((3000, 20)) < np.where(positive, 0.4, 0.01)[:, None],
                       draw.random((3000, 200)) < np.where(other, 0.3, 0.01)[:, None]]).astype(np.float32)
    flipped = draw.random(3000) < 0.1
    found = toxicity.label_model(votes, np.where(flipped, ~positive, positive).astype(float)) > 0.5
    assert (found != positive).mean() < 0.5 * flipped.mean()
