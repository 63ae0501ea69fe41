"""Packing: exact optima on small cases, valid sequences, and the tokenizer's own ids."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickmart.llm import packing


@pytest.fixture(scope="module")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def fewest(lengths: list[int], capacity: int) -> int:
    """The least number of sequences, by trying every way."""
    @cache
    def search(left: tuple[int, ...]) -> int:
        if not left:
            return 0
        first, rest = left[0], left[1:]
        best = len(left)
        def fill(room: int, at: int, kept: tuple[int, ...]) -> None:
            nonlocal best
            if at == len(rest):
                best = min(best, 1 + search(kept))
                return
            if rest[at] <= room:
                fill(room - rest[at], at + 1, kept)
            fill(room, at + 1, kept + (rest[at],))
        fill(capacity - first, 0, ())
        return best
    return search(tuple(sorted(lengths, reverse=True)))


def test_reduction_keeps_the_optimum():
    rng = random.Random(5)
    for _ in range(300):
        capacity = rng.randint(6, 20)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 9))]
        counts = np.bincount(lengths, minlength=capacity + 1)
        fixed, left = packing.reduce_by_dominance(counts, capacity)
        used = sum(n for _, n in fixed)
        assert all(sum(chosen) <= capacity for chosen, _ in fixed)
        assert used + fewest(np.repeat(np.arange(capacity + 1), left).tolist(), capacity) == fewest(lengths, capacity)


def test_places_fill_sequences_without_gaps():
    rng = np.random.default_rng(3)
    counts = np.bincount(rng.integers(1, 1025, 5000), minlength=1025)
    places = packing.plan_places(counts)
    length = np.repeat(np.arange(1025), counts)
    rank = np.concatenate([np.arange(n) for n in counts])
    check_sequences(length, *places.find(length, rank))
    assert places.find(length, rank)[0].max() + 1 <= np.ceil(length.sum() / 1024) * 1.01


def check_sequences(length, sequence, offset, capacity=1024) -> None:
    inside = defaultdict(list)
    for n, s, o in zip(length, sequence, offset):
        inside[int(s)].append((int(o), int(n)))
    for pieces in inside.values():
        end = 0
        for o, n in sorted(pieces):
            assert o == end
            end += n
        assert end <= capacity


def test_fast_ids_equal_the_tokenizer(tokenizer_dir):
    full = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    rng = random.Random(1)
    letters = "aé ñ\n\t'sT1²߀中 　 ​🙂½ⅷ_-\x1f\x85"
    texts = ["", "a <|endoftext|> b", "x" * 3000, *("".join(rng.choice(letters) for _ in range(60)) for _ in range(400))]
    for text in texts:
        assert packing.encode(text, tokenizer_dir).tolist() == full.encode(text, add_special_tokens=False).ids


def test_documents_are_cut_and_placed(spark, tokenizer_dir):
    rng = random.Random(2)
    texts = [None, "", "word " * 1023, "word " * 1024, *(" ".join("ab" * rng.randint(1, 3) for _ in range(rng.randint(1, 2500))) for _ in range(60))]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(None, "same", "x")] * 2,
                                 "doc_id long, text string, length string").repartition(3)
    got = packing.pack_documents(rows, tokenizer_dir).collect()
    check_sequences(*zip(*[(r.length, r.sequence_id, r.offset) for r in got]))
    for k, text in enumerate(texts):
        ids = [*packing.encode(text or "", tokenizer_dir).tolist(), 2]
        pieces = sorted((r for r in got if r.doc_id == k), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert all(r.length == 1024 for r in pieces[1:]) and len(pieces) == -(-len(ids) // 1024)
        for r in pieces:
            own = np.array(ids[r.start:r.start + r.length], dtype="<u4")
            assert len(own) == r.length and zlib.crc32(own.tobytes()) == r.ids_crc32
        assert sum(r.length for r in pieces) == len(ids)
    assert len([r for r in got if r.doc_id is None]) == 2
    assert packing.pack_documents(rows.limit(0), tokenizer_dir).count() == 0


def test_texts_that_the_fast_encoder_refuses(tokenizer_dir):
    text = "a" + " " * 1_000_000 + "b"
    full = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    assert packing.encode(text, tokenizer_dir).tolist() == full.encode(text, add_special_tokens=False).ids
