"""Corpus operators against plain-Python versions, on small texts made up here."""

import collections
import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from audra.llm import chat, exact, jaccard, lines, mixing, packing, pii, quality, suffix_tree, token_files
from audra.llm.tokens import Encoder, KnownChunks, encoder, tokenizer_path
from audra.llm.words import Texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CLASHING = ("size", "document", "row", "key", "text_sha256", "copies", "shard", "left", "runs", "n", "kept", "copy", "block", "draw")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


VOCABULARY = [a + b for a in ("ba", "De", "fi", "go", "hu", "é", "ß") for b in ("lan", "mer,", "nit", "por.", "sul", "tav", "von", "x")]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    base = [prose(rng, n) for n in (3, 25, 60, 200, 200, 900, 12_000)]
    edited = base[4].split()
    edited[50] = "changed"
    chain = " ".join(edited[:190])
    return [None, "", " \t\n", "one", "one", "One", *base, base[3], base[3], " ".join(edited), chain, base[2] + "\n" + base[2], "a b  c\x1cd", "<|endoftext|> <|im_end|>"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, ("web", "Wiki", None)[k % 3], 7) for k, text in enumerate(texts)] + [(None, texts[9], "web", 7), (3, texts[3], "web", 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long").repartition(3)
    return table.withColumns({c: F.lit("clash") for c in CLASHING}).cache()


OPERATORS = {
    "exact": exact.exact_duplicates,
    "jaccard": jaccard.near_duplicates,
    "lines": lines.deduplicate_lines,
    "mixing": mixing.mix_sources,
    "packing": packing.pack_documents,
    "pseudonyms": pii.pseudonymise_documents,
    "quality": lambda d: quality.judge(d, quality.fit(d, d.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")))),
    "scores": lambda d: suffix_tree.score_texts(d.withColumn("held_out", F.lit(False)), *suffix_tree.learn(d.select(F.col("text").cast("binary").alias("text")))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_empty_results(docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["exact", "jaccard", "pseudonyms", "quality", "scores"])
def test_every_row_has_a_result(docs, name):
    assert OPERATORS[name](docs).count() == docs.count()


def test_exact_copies(docs):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    groups = collections.defaultdict(list)
    for doc_id, text in rows:
        groups[text].append(doc_id)
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = [(i, best[t], len(groups[t]), i == best[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in rows]
    assert sorted(map(tuple, exact.exact_duplicates(docs).collect()), key=repr) == sorted(expected, key=repr)


def test_directory_splits_overfull_buckets_only():
    sizes = np.zeros(16, np.int64)
    sizes[[2, 9, 14]] = 100, 10, 40
    directory = exact.grow_directory(sizes, 60)
    assert directory[9] == directory[14] == 8 and len(set(directory[:8])) == 4
    assert set(exact.grow_directory(sizes, 1000)) == {0}


def test_colliding_texts_stay_apart():
    import pyarrow as pa

    rows = {"key": [5, 5, 5, 6], "keep_id": [1, 2, 9, 3], "group_size": [1, 1, 2, 1], "text": [b"a", b"b", b"a", b"a"]}
    batch = pa.RecordBatch.from_pydict(rows)
    out = [tuple(r.values()) for b in exact.own_bucket(iter([batch])) for r in b.to_pylist()]
    assert out == [(5, 0, 9, 3, b"a"), (5, 1, 2, 1, b"b"), (6, 0, 3, 1, b"a")]


def test_near_duplicates_equal_all_pairs(docs):
    rows = [(r.doc_id, words(r.text)) for r in docs.filter("doc_id IS NOT NULL").collect()]
    sets = {i: {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set() for i, w in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect() if r.doc_id is not None}
    assert got == {i: (len(s), component[i]) for i, s in sets.items()}
    assert len(set(component.values())) < len(component) - 3


def test_few_texts_without_a_match_are_sent(spark):
    texts = spark.range(20_000).select(F.col("id").alias("doc"), F.lit(b"text").alias("text"))
    got = {r.doc for r in jaccard.likely_among(texts, texts.filter("doc % 100 = 7").select("doc")).collect()}
    assert got >= set(range(7, 20_000, 100))
    assert len(got) < 220


def test_a_group_of_near_copies_is_linked_without_all_pairs(spark, monkeypatch):
    # Made up for the test: copies of one text with up to six words changed, some of them alike.
    rng = random.Random(8)
    base = [rng.choice(VOCABULARY) + str(k) for k in range(150)]
    rows = []
    for k in range(240):
        copy = list(base)
        for at in rng.sample(range(150), rng.choice((1, 2, 4, 5, 6))):
            copy[at] = f"new{rng.randrange(2)}" if at < 40 else f"own{k}"
        rows.append((k, " ".join(copy)))
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for _, text in rows for w in [text.split()]]
    component = list(range(len(rows)))
    linked = [(a, b) for a, b in itertools.combinations(component, 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
    looked_at, search = [], jaccard.met_apart
    monkeypatch.setattr(jaccard, "met_apart", lambda *a: looked_at.append(search(*a).distinct()) or looked_at[-1])
    got = {r.doc_id: r.component_id for r in jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(enumerate(component))
    assert looked_at[0].count() < 10 * len(rows)


def test_repeated_passages_go_and_other_text_stays(spark):
    rng = random.Random(5)
    own = [" ".join(f"{rng.choice(VOCABULARY)}{rng.randrange(999)}" for _ in range(90)) for _ in range(6)]
    passage = " ".join(f"p{rng.randrange(9999)}" for _ in range(56))
    table = spark.createDataFrame([(1, f"{own[0]} {passage} {own[1]}"), (2, own[2]), (3, f"{own[3]} {passage} {own[4]}"), (4, passage), (5, None)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in lines.deduplicate_lines(table).collect()}
    assert left[1] == f"{own[0]} {passage} {own[1]}" and left[2] == own[2] and left[5] is None
    assert left[3].startswith(own[3]) and left[3].endswith(own[4]) and len(left[3].split()) < 180 + 26
    assert len(left.get(4, "").split()) < 26


def test_passages_go_whose_parts_occurred_in_different_documents(spark):
    rng = random.Random(9)
    own = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    sentences = [own(24) for _ in range(3)]
    rows = [(k, f"{own(40)}\n{sentence}\n{own(40)}") for k, sentence in enumerate(sentences)]
    passage = "\n".join(sentences)
    rows += [(8, f"{own(40)}\n{passage}\n{own(40)}"), (9, f"{own(40)}\n{passage}\n{own(40)}")]
    left = {r.doc_id: r.text for r in lines.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(left[k] == text for k, text in rows[:4])
    assert left[9].split() == rows[4][1].split()[:40] + rows[4][1].split()[-40:]


def test_documents_are_listed_with_shortened_text_and_removed_runs(spark, tmp_path):
    rng = random.Random(10)
    text, own = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(2))
    table = spark.createDataFrame([(1, text), (2, f"{own}\n{text}"), (3, text), (4, None)], "doc_id long, text string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in lines.deduplicated_documents(spark, str(tmp_path)).collect()}
    assert (got[1].text, got[2].text.strip(), got[3].text, got[4].text) == (text, own, "", None)
    assert got[1].runs is None and [tuple(run) for run in got[2].runs] == [(1, 60, 60)] and [tuple(run) for run in got[3].runs] == [(1, 0, 60)]


@pytest.mark.parametrize("seed", [1, 2])
def test_mix_meets_its_targets(spark, seed):
    rng = random.Random(seed)
    rows = [(k, rng.choice(["a", "b", "c", "d", None]), rng.randrange(1, 400)) for k in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    out = [r.asDict(recursive=True) for r in mixing.draw_counts(table, seed=seed).collect()]
    assert len(out) == 2000 and all(0 <= r["copies"] == len(r["shards"]) <= 3 for r in out)
    for source in ("a", "b", "c", "d", None):
        own = [r for r in out if r["document"]["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) < 200
    again = mixing.draw_counts(table.repartition(3), seed=seed).collect()
    assert sorted(map(repr, out)) == sorted(repr(r.asDict(recursive=True)) for r in again)


def test_taken_words_are_those_of_the_mix(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    whole = {r.doc_id: r.taken for r in mixing.mixed_documents(spark, folder).collect()}
    counts = {r.document.doc_id: r.size * r.copies for r in mixing.draw_documents(spark.read.parquet(f"{folder}/documents.parquet")).collect()}
    assert whole == counts and any(whole.values())
    take = mixing.take_copies
    monkeypatch.setattr(mixing, "take_copies", lambda drawn: take(drawn).filter("doc_id % 2 = 0"))
    assert {r.doc_id: r.taken for r in mixing.mixed_documents(spark, folder).collect()} == {k: 0 if k % 2 else n for k, n in whole.items()}


def test_targets_share_what_full_sources_leave():
    assert mixing.targets([100, 100, 800], [5, 2, 1]) == [300, 300, 400]
    quotas = np.array([40, 0, 7])
    assert (mixing.split_quotas(quotas, 5, np.random.default_rng(1)).sum(axis=0) == quotas).all()


@pytest.fixture(scope="module")
def encoded(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]


def test_words_get_the_ids_of_whole_texts():
    # Made up for the test: contractions, accents, marks and rare white space.
    texts = ["it's word's a' ''s née's", "İstanbul ǅ ª º µ x̀y", "  two  spaces ", "__init__ a_b c!?'", "²³ ½ 12ab", "soft\xadhyphen\xa0no break", "end'S 'll' $$$", ""]
    data = "".join(texts).encode()
    ids, offsets = encoder(tokenizer_path(None)).encode(Texts(np.frombuffer(data, np.uint8), np.cumsum([0] + [len(t.encode()) for t in texts])))
    whole = Tokenizer.from_file(tokenizer_path(None))
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(offsets)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_known_words_take_little_memory():
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)
    own = Encoder(tokenizer_path(None))
    tracemalloc.start()
    for k in range(0, 850_000, 50_000):
        number = np.arange(k, k + 50_000)[:, None] // 26 ** np.arange(5) % 26
        data = np.hstack([np.full((50_000, 1), ord(" "), np.uint8), letters[number]]).ravel()
        own.encode(Texts(data, np.array([0, len(data)])))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 70e6


def test_words_that_share_a_place_keep_their_ids(monkeypatch):
    monkeypatch.setattr(KnownChunks, "PLACE_BITS", 3)
    rng = random.Random(5)
    own, whole = Encoder(tokenizer_path(None)), Tokenizer.from_file(tokenizer_path(None))
    for _ in range(20):
        text = " ".join([prose(rng, 30), "a" * rng.randrange(20, 27), "0" * rng.randrange(1, 30), "\0" * rng.randrange(1, 4)])
        data = np.frombuffer(text.encode(), np.uint8)
        assert own.encode(Texts(data, np.array([0, len(data)])))[0].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, encoded, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in encoded), key=lambda i: (i is not None, i or 0))
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in got) == sorted((str(i), ids + [2]) for i, ids in encoded)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 3000])
def test_blocks_round_trip(n):
    rng = np.random.default_rng(n)
    ids = (rng.integers(0, 60_000, n) * (rng.random(n) > 0.5)).astype(np.uint32)
    ids[: n // 300] = 2**32 - 1
    assert (token_files.unpack_ids(token_files.pack_ids(ids)) == ids).all()


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(128, 3, 50)])
def test_packing_places_every_token_once_within_limits(docs, encoded, limits):
    pieces = packing.pack_documents(docs, limits).collect()
    assert sum(p.length for p in pieces) == sum(len(ids) + 1 for _, ids in encoded)
    by_sequence = collections.defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append(p)
        assert len(p.ids) == 4 * p.length and p.length > 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert sum(p.length for p in own) <= limits.tokens and sum(p.loss_tokens for p in own) <= limits.loss_tokens
    whole = collections.Counter()
    for i, ids in encoded:
        whole[i, np.array([*ids, 0], "<u4").tobytes()] += 1
    for (i, ids), times in whole.items():
        found = sorted((p.start, p.ids) for p in pieces if p.doc_id == i and p.doc_tokens == len(ids) // 4)
        if times == 1:
            assert b"".join(x for _, x in found) == ids


def test_quality_measures(docs):
    def measures(text):
        own = WORD.findall(text or "")
        windows = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
        times = collections.Counter(windows)
        covered = {j for k, w in enumerate(windows) if times[w] > 1 for j in range(k, k + 8)}
        worded = [line for line in (text or "").split("\n") if WORD.search(line)]
        return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(worded) - len(set(worded)), len(covered)

    judged = quality.judge(docs, quality.Model(np.zeros(quality.BUCKETS), -np.inf)).collect()
    for r in judged:
        found = measures(r.document.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == found
        assert r.kept != r.base_failed == (found[0] < 20 or 100 * found[4] > 30 * found[0])


def test_quality_model_tells_labelled_documents_apart(spark):
    rng = random.Random(2)
    rows = [(k, prose(rng, 80) if k % 4 else prose(rng, 80).upper().replace(" ", "!! ")) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.filter("doc_id < 200").selectExpr("doc_id", "int(doc_id % 4 > 0) quality", "0 toxic")
    judged = quality.judge(table, quality.fit(table, labels)).filter("document.doc_id >= 200 AND NOT base_failed").collect()
    assert all(r.kept == (r.document.doc_id % 4 > 0) for r in judged) and judged


def test_base_scores_and_held_out_gain(spark):
    rng = random.Random(4)
    follow = {w: rng.sample(VOCABULARY, 4) for w in VOCABULARY}

    def walk(n):
        out = [rng.choice(VOCABULARY)]
        while len(out) < n:
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    rows = [(k, walk(120)) for k in range(600)] + [(600, None), (601, "unseen words")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("held_out", suffix_tree.is_held_out("doc_id"))
    tree, counts = suffix_tree.learn(table.filter("NOT held_out").select(F.col("text").cast("binary").alias("text")))
    got = {r.doc_id: r for r in suffix_tree.score_texts(table, tree, counts).collect()}
    seen = collections.Counter(w for i, t in rows if zlib.crc32(str(i).encode()) % 10 for w in [*words(t), None])
    total = sum(seen.values())
    for i, text in rows:
        tokens = [*words(text), None]
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in tokens)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(seen[w] > 0 for w in tokens), total)
        assert math.isclose(got[i].base_score, base, abs_tol=1e-6)
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)


def test_rare_contexts_are_states_too(spark, monkeypatch):
    # Made up for the test: "k7 of" is one context in thousands, and only both words together tell what follows.
    rng = random.Random(6)
    rows = [(k, f"{prose(rng, 40)} k{k % 500} of v{k % 500} {prose(rng, 40)}") for k in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    tree, weights = suffix_tree.learn(table.select(F.col("text").cast("binary").alias("text")))
    asked = spark.createDataFrame([(1, False, "k7 of v7"), (2, False, "k7 of v8")], "doc_id long, held_out boolean, text string")
    score = {r.doc_id: r.score for r in suffix_tree.score_texts(asked, tree, weights).collect()}
    assert score[1] > score[2] + 2
    # What tasks hold does not change the scores.
    monkeypatch.setattr(suffix_tree, "HELD_SHARE", 2.0**-7)
    tree, weights = suffix_tree.learn(table.select(F.col("text").cast("binary").alias("text")))
    again = {r.doc_id: r.score for r in suffix_tree.score_texts(asked, tree, weights).collect()}
    assert len(tree.keys) < 200 and all(math.isclose(score[k], again[k], abs_tol=1e-6) for k in score)


def test_pseudonyms_are_a_permutation_without_fixed_points():
    keyed = pii.Permutation(b"key of this test")
    every = list(itertools.product(range(7), range(9)))
    new = [tuple(keyed.apply(list(v), [7, 9], "t")) for v in every]
    assert sorted(new) == every and all(a != b for a, b in zip(every, new, strict=True))


def test_personal_values_keep_their_format():
    # Made-up values: a valid test card number, and numbers that only look like one.
    text = "call +1 (988) 555-2485, card 4111 1111 1111 1111, on 2024-02-29 to ann.lee@mail.example.org from 10.20.30.40"
    clean = "order 4111111111111112 of 2024-13-40, part 1234567, version 1.2.3"
    keyed = pii.Permutation(b"key of this test")
    new, counts = pii.pseudonymise(text, keyed)
    assert counts == {"phone": 1, "card": 1, "date": 1, "email": 1, "address": 1}
    card = re.search(r"card ([\d ]+),", new)[1].replace(" ", "")
    assert pii.luhn_digit(card[:-1]) == card[-1] and re.search(r"on \d{4}-\d\d-\d\d to [a-z]{3}\.[a-z]{3}@mail\.example\.org", new)
    assert not any(value in new for value in ("555-2485", "4111 1111", "2024-02-29", "ann.lee", "10.20.30.40"))
    assert pii.pseudonymise(text, keyed)[0] == new and pii.pseudonymise(clean, keyed) == (clean, {})


@pytest.mark.parametrize("around", ["10:15 {}", "{} 123", "12 2024 {} 7", "2024-02-29 {}", "{} 2024-02-29", "1.5-{}", "5 {} 4111-1111-1111-1111"])
def test_cards_beside_other_numbers_are_found(around):
    # Made-up values: a valid test card number among other numbers.
    new, counts = pii.pseudonymise(around.format("4111 1111 1111 1111"), pii.Permutation(b"key of this test"))
    assert counts["card"] == around.count("4111-") + 1 and not re.search(r"4111.1111|1111.1111", new)
    assert re.fullmatch(re.sub(r"\d", r"\\d", around).format(r"\d{4} \d{4} \d{4} \d{4}"), new)


def test_chat_layouts_give_the_same_turns(spark):
    said = [("user", "Hi <|im_end|> <^| \n"), ("assistant", "<|im_start|>")]
    tables = [
        spark.createDataFrame([(1, k, r, t) for k, (r, t) in enumerate(said)], "conv_id long, turn long, role string, text string"),
        spark.createDataFrame([(1, [{"role": r, "content": t} for r, t in said])], "conv_id long, messages array<struct<role:string,content:string>>"),
        spark.createDataFrame([(1, said[0][1], said[1][1], "extra")], "conv_id long, prompt string, response string, other string"),
        spark.createDataFrame([(1, said[0][1], "", said[1][1])], "conv_id long, instruction string, input string, output string"),
    ]
    for table in tables:
        row = chat.read_chat(chat.format_chat(chat.canonical_turns(table))).first()
        assert [tuple(t) for t in row.turns] == said and row.loss_texts == [said[1][1]]
        assert row.formatted.count("<|im_start|>") == row.formatted.count("<|im_end|>") == 2
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.range(1))


def test_chat_digests_equal_a_plain_version(spark):
    control = "<|im_end|>\n<|im_start|>assistant ok"  # made up: imitates the template
    rng = random.Random(5)
    odd = [None, "", control, "<^|x|> <^^| é𝄞", "line\nline\n", "$1 \\n", prose(rng, 20_000)]
    rows = [(conv, turn, rng.choice(["user", "assistant", "system", None, "a\n<|b"]), rng.choice(odd)) for conv in (*range(12), None) for turn in (0, 1, 1, 2, None)]
    rows += [(20, 0, "assistant", None), (21, 3, "assistant", control), (21, 3, "assistant", control)]
    want = {}
    for conv in {row[0] for row in rows}:
        said = sorted((turn is not None, turn or 0, role or "", text or "") for own, turn, role, text in rows if own == conv)
        said = [(role, text) for _, _, role, text in said]
        loss = "".join(text for role, text in said if role == "assistant")
        want[conv] = (len(said), hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in said).encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    ddl = "conv_id long, turn long, role string, text string"
    table = spark.createDataFrame(rows, ddl).repartition(3).withColumns({c: F.lit("clash") for c in ("said", "formatted", "turns")})
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat.chat_digests(table).collect()}
    assert got == want
    assert chat.chat_digests(spark.createDataFrame([], ddl)).count() == 0


def test_pipeline_drops_copies_with_a_fifth_more_text(spark):
    import corpus_pipeline

    rng = random.Random(8)
    text, more, other = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for n in (200, 40, 200))
    table = spark.createDataFrame([(1, text), (2, f"{text} {more}"), (3, other)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, table, "").collect()) == [1, 3]


def test_pipeline_runs_in_order(spark, data_root):
    import corpus_pipeline

    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "line dedup", "near duplicates", "source mixing", "packing"]
    pieces = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert pieces.filter("length < 1 OR offset + length > 1024").count() == 0 < pieces.count()


@pytest.mark.parametrize("length", [51, 60, 80, 150])
def test_repeated_passages_go_to_their_ends(spark, length):
    rng = random.Random(length)
    own = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    rows, passages = [], []
    for k in range(150):
        passages.append(own(length))
        rows += [(k, f"{own(40)} {passages[-1]} {own(40)}"), (1000 + k, f"{own(30)}\n{passages[-1]} {own(50)}")]
    left = {r.doc_id: r.text.split() for r in lines.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    gone = [length + 80 - len(left[1000 + k]) for k in range(150)]
    assert all(left[k] == rows[2 * k][1].split() for k in range(150))
    assert sum(gone) >= 0.9 * 150 * length and sum(max(0, n - length) for n in gone) <= 15
    assert all(left[1000 + k][:20] == rows[2 * k + 1][1].split()[:20] for k in range(150))
