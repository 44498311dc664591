"""Token files, vocabulary alignment and phrases against plain versions of themselves, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from logtide.llm import phrases, token_counts, token_files, vocabulary_alignment
from logtide.llm.piece_cache import ByteLevelEncoder, byte_characters, spaced_parts

SCHEMA = "doc_id long, text string, lang string, start string, ids string, phrase string, row string"
WORDS = "river stone quiet lantern morning copper window garden".split()
ODD = ["  two  spaces \n\n and\ttabs \n ", "It's 12½ <|endoftext|> naïve", "日本語 テキスト🙂 x's", "▁marked", " ", "\x1c \x85 x  y", "a" * 5_000, "ﬁne\u0000end", "x  \n y \n"]


def prose(seed: int, n: int = 30) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


TEXTS = [(7, prose(7)), (3, None), (5, ""), (7, prose(8)), (7, prose(7)), (None, "no id"), (9, prose(9, 20_000)), *((100 + i, t) for i, t in enumerate(ODD))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "s", "i", "p", "r") for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library(special_as_text: bool = False):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    found.encode_special_tokens = special_as_text
    return found


def test_parts_make_up_the_text():
    for text in [*ODD, prose(1), "", "a b", " a", "a "]:
        assert " " + " ".join(spaced_parts(text)) == " " + text


def test_each_word_is_encoded_and_kept_once():
    encoder, asked = ByteLevelEncoder(token_counts.read_tokenizer(vocabulary("byte_bpe_50k.json"))), Counter()
    tokenize = encoder.tokenize
    encoder.tokenize = lambda characters: asked.update([characters]) or tokenize(characters)
    for text in ["a river, a stone", "river stone, naïve stone", *ODD]:
        assert np.frombuffer(encoder(text), np.uint32).tolist() == library(True).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.spaced[text], np.uint32).tolist() == library(True).encode(" " + text, add_special_tokens=False).ids
    assert set(asked.values()) == {1}
    assert "river" in encoder.spaced and not {" river", " stone"} & {*encoder.spaced, *encoder.bare}


@pytest.mark.parametrize("ids", [[5], [0, 4_294_967_295], [7] * 4096, list(range(10_000)), np.random.default_rng(1).zipf(1.3, 9_000).clip(max=2**32 - 1).tolist()])
def test_packed_blocks_unpack_from_any_place(ids):
    packed, starts = token_files.pack(np.array(ids, np.uint32))
    assert len(starts) == -(-len(ids) // token_files.BLOCK)
    for first, stop in [(0, None), (len(ids) // 2, len(ids) // 2 + 3), (len(ids), None)]:
        assert token_files.unpack(packed, starts, len(ids), first, stop).tolist() == ids[first:stop]


def test_token_files_hold_the_corpus_in_order(spark, docs, empty, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "RUN", 500)
    tokenizer, path = token_counts.read_tokenizer(vocabulary("byte_bpe_50k.json")), str(tmp_path / "all")
    token_files.write_tokens(docs, tokenizer, 2, path)
    rows = sorted(token_files.read_documents(spark, path).collect(), key=lambda r: r["start"])
    expected = Counter((i, tuple(library().encode(t or "", add_special_tokens=False).ids + [2])) for i, t in TEXTS)
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows) == expected
    assert [r["doc_id"] for r in rows] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i))
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()
    whole = np.frombuffer(b"".join(r["ids"] for r in rows), "<u4")
    assert token_files.read_span(spark, path, 20, 900).tolist() == whole[20:900].tolist()
    token_files.write_tokens(empty, tokenizer, 2, str(tmp_path / "none"))
    assert token_files.read_documents(spark, str(tmp_path / "none")).isEmpty()


def plain_alignment() -> Counter:
    import sentencepiece

    first, second = library(True), sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    byte_of = {c: i for i, c in enumerate(byte_characters())}
    bytes_a = lambda i: bytes(byte_of[c] for c in first.id_to_token(i))
    bytes_b = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found, counts = [], Counter()
    for doc_id, text in TEXTS:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if text and {b"".join(map(bytes_a, a)), b"".join(map(bytes_b, b))} != {(" " + text).encode()}:
            a, b = [], []
        ends_a, ends_b = (np.cumsum([len(of(i)) for i in ids]).tolist() for of, ids in ((bytes_a, a), (bytes_b, b)))
        shared = [(ends_a.index(e) + 1, ends_b.index(e) + 1) for e in sorted({*ends_a} & {*ends_b})]
        links = [(a[i - 1], b[j - 1]) for i, j in shared]
        groups = ";".join(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}" for (i, j), (k, m) in zip([(0, 0), *shared], shared))
        counts.update(links)
        found.append((doc_id, len(a), len(b), links, groups))
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return Counter((i, a, b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups) for i, a, b, links, groups in found)


@pytest.mark.parametrize("held_pairs", [0, 3, 1 << 20])
def test_alignment_matches_a_plain_one_however_many_pairs_tasks_hold(docs, empty, held_pairs):
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        settings = token_counts.read_tokenizer(vocabulary("byte_bpe_50k.json")), file.read()
    assert Counter(map(tuple, vocabulary_alignment.align_texts(docs, *settings, held_pairs=held_pairs).collect())) == plain_alignment()
    assert vocabulary_alignment.align_texts(empty, *settings, held_pairs=held_pairs).isEmpty()


def test_parts_are_aligned_together_and_only_once():
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        parts = vocabulary_alignment.Parts(vocabulary_alignment.Aligner(token_counts.read_tokenizer(vocabulary("byte_bpe_50k.json")), file.read()))
    numbers, lengths, found = parts.add(["river stone river", None, "river \u2581marked", "stone"])
    assert (numbers.tolist(), lengths.tolist(), found.same.tolist()) == ([0, 1, 0, 1], [3, 0, 0, 1], [True, True, False])
    assert found.n_a.tolist()[2] == found.n_b.tolist()[2] == found.n_links.tolist()[2] == 0
    numbers, _, found = parts.add(["stone quiet river"])
    assert numbers.tolist() == [1, 3, 0] and len(found.n_a) == 1


def plain_phrases(rows: list[tuple], fewest: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 5):
                own.update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, f in counts.items():
        scored = {p: min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))) for p, a in f.items() if len(p) > 1 and a >= fewest}
        inside = {p for q in scored for i in range(len(q)) for p in (q[i:j] for j in range(i + 2, len(q) + 1)) if p != q and 100 * f[q] >= 80 * f[p]}
        ranked = sorted((-s, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]) for p, (s, k) in scored.items() if p not in inside)[:top]
        n = sum(c for p, c in f.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [3, 12, 2000])
def test_phrases_match_a_count_of_all(spark, empty, top, monkeypatch):
    """With few places, several rounds of growing are needed; blocks of a few texts must add up."""
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 3_000)
    draw = random.Random(4)
    vocabulary = [*"abcdefghijklmnopqrst", "É", "straße", "of", "THE"]
    fixed = ["the quiet harbour town", "of the a b", "É straße É straße"]
    text = lambda: " ".join(draw.choice(fixed) if draw.random() < 0.2 else draw.choices(vocabulary, range(1, 25))[0] + draw.choice(["", "", "", ",", "\t"]) for _ in range(60))
    rows = [(draw.choice(["en", "en", "fr", None]), text()) for _ in range(150)] + [("en", None), ("fr", ""), ("de", "one. two"), (None, "\n.,")]
    docs = spark.createDataFrame([(1, t, lang, "s", "i", "p", "r") for lang, t in rows], SCHEMA)
    assert sorted(map(tuple, phrases.mine_phrases(docs, fewest=5, top=top).collect())) == plain_phrases(rows, 5, top)
    assert phrases.mine_phrases(empty).isEmpty()


def test_scores_are_exact_beyond_64_bits(spark):
    made = spark.createDataFrame([("en", "a b", 9 * 10**17 + 7)], "lang string, phrase string, f long")
    parts = spark.createDataFrame([("en", "a", 10**18), ("en", "b", 10**18 + 3)], made.schema)
    assert [r["score"] for r in phrases.score_phrases(made, parts).collect()] == [2_000_000 * (9 * 10**17 + 7) // (2 * 10**18 + 3)]
