"""Best-fit packing against a version that places one piece at a time, on small texts made up here."""

import collections
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from audra.llm import best_fit


def one_at_a_time(lengths, limit):
    """Room left in every sequence."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [k for k, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=lambda k: rooms[k])] -= length
        else:
            rooms.append(limit - length)
    return rooms


@pytest.mark.parametrize("seed", range(6))
def test_plan_equals_best_fit_of_single_pieces(seed):
    rng = random.Random(seed)
    limit = rng.choice([1, 10, 64, 100])
    counts = {n: rng.choice([0, 1, 3, 40]) for n in range(1, limit + 1) if rng.random() < 0.6}
    used = collections.defaultdict(list)
    for length, first, pieces, each, sequence, offset in best_fit.plan_sequences(counts, limit):
        for k in range(pieces):
            used[sequence + k // each].append((offset + k % each * length, length))
    for places in used.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
    rooms = one_at_a_time([n for n, times in counts.items() for _ in range(times)], limit)
    assert sorted(limit - sum(n for _, n in places) for places in used.values()) == sorted(rooms)
    assert sorted(used) == list(range(len(rooms)))


def test_documents_are_packed_whole(spark):
    rng = random.Random(1)
    texts = [None, "", "<|endoftext|> Café", *(" ".join(rng.choice(["one", "Two,", "drei"]) for _ in range(rng.randrange(150))) for _ in range(120))]
    rows = [(k, t, "clash") for k, t in enumerate(texts)] + [(5, texts[5], "clash"), (None, "x", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(4)
    pieces = best_fit.pack_best_fit(table, limit=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for k, t, _ in rows}
    found, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(p.ids) and len(p.ids) == 4 * p.length
        found[p.doc_id].append((p.piece, p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    for k, parts in found.items():
        parts = sorted(parts)[:: 2 if k == 5 else 1]
        assert [x for _, _, ids in parts for x in ids] == own[k] and [p for p, _, _ in parts] == list(range(len(parts)))
        assert all(len(ids) == 64 for _, _, ids in parts[1:]) and [s for _, s, _ in parts] == [0, *np.cumsum([len(i) for _, _, i in parts])[:-1]]
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= 64
    assert set(found) == set(own) and len(sequences) == len(one_at_a_time([p.length for p in pieces], 64))


def test_no_documents_give_no_pieces(spark):
    assert best_fit.pack_best_fit(spark.createDataFrame([], "doc_id long, text string")).count() == 0
