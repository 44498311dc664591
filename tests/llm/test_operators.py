"""Corpus operators against plain versions of themselves, on small made-up rows with nulls, repeats and clashing names."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from logtide.llm import boosted_trees, byte_bpe, decontaminate, html_text, language_id, language_model, line_dedup, pseudonyms, quality, simhash, token_counts
from logtide.llm.text import sample_by_hash

SCHEMA = "doc_id long, text string, lang string, component string, ids string, marks string, n_tokens string"
WORDS = "river stone quiet lantern morning copper window garden letter winter silver bridge answer harbor little".split()


def sentence(seed, n=40):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


TEXTS = [(1, sentence(1)), (2, sentence(1)), (3, None), (4, ""), (5, "  \n\t"), (6, "It's 12½ <|endoftext|> naïve\n\n日本語 x's"), (7, sentence(7, 30_000)), (1, sentence(1)), (None, "no id here at all"), (8, sentence(8))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "c", "i", "m", "n") for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_matches_the_library_and_decodes(spark, docs, empty):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(docs, ranks, decoded_col="again")
    got = Counter((r[0], bytes(r["ids"]), bytes(r["again"]), bytes(r["back"])) for r in encoded.withColumn("back", byte_bpe.decode(spark, F.col("ids"), ranks)).collect())
    assert got == Counter((i, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode(), (t or "").encode()) for i, t in TEXTS)
    assert byte_bpe.encode(empty, ranks).count() == 0


def test_token_counts_match_the_library(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, tokenizer = Tokenizer.from_file(path), token_counts.read_tokenizer(path)
    got = Counter(map(tuple, token_counts.count_tokens(docs, tokenizer).collect()))
    assert got == Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in TEXTS)
    assert token_counts.count_tokens(empty, tokenizer).count() == 0
    with pytest.raises(ValueError):
        token_counts.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_language_model_counts_exactly_and_beats_word_counts(spark, empty):
    rows = [(i, " ".join(["north wind blows cold"] * 5 if i % 2 else ["warm south rain falls"] * 5)) for i in range(60)] + [(60, None), (61, "unseen words")]
    learn = lambda i: i < 50
    got = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), learn).collect()
    counts = Counter(w for i, t in rows if learn(i) for w in language_model.split_words(t or ""))
    total, texts = sum(counts.values()), dict(rows)
    for r in got:
        words = language_model.split_words(texts[r["doc_id"]] or "")
        assert r["base_score"] == pytest.approx(sum(log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words))
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
    assert all(r["score"] > r["base_score"] for r in got if 50 <= r["doc_id"] < 60)
    assert language_model.score_documents(empty, learn).count() == 0


def test_language_model_learns_from_documents_outside_its_first_sample(spark):
    rows = [(i, " ".join(["north wind blows cold", "warm south rain falls"][i % 2 :][:1] * 40)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2, "doc_id")
    odd_first = language_model.sample_by_hash(docs, "doc_id", 1).first()["doc_id"] % 2
    got = language_model.score_documents(docs, lambda i: i < 390, sample=1).filter("doc_id >= 390").collect()
    other = [r["score"] / r["n_tokens"] for r in got if r["doc_id"] % 2 != odd_first]
    # Predicting each word by its frequency alone gives about -0.9.
    assert min(other) > -0.45


def test_network_probabilities_of_all_symbols_sum_to_one():
    network = language_model.Network(np.arange(1, 24.0))
    state = np.random.default_rng(1).normal(size=(1, language_model.HIDDEN)).astype(np.float32)
    assert np.exp(network.log_probability(np.repeat(state, 23, 0), np.arange(23))).sum() == pytest.approx(1, abs=1e-3)


def test_tree_search_links_what_comparing_all_pairs_links(spark, docs, empty):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(30)]
    prints = sorted({c ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(4))) & (2**64 - 1) for c in centres for _ in range(8)})
    nodes = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "node long, print long")
    part = list(range(len(prints)))
    for i, p in enumerate(prints):
        for j in range(i):
            if (p ^ prints[j]).bit_count() <= 3:
                part = [part[j] if x == part[i] else x for x in part]
    for tree_size in (4, 1000):
        found = {r["node"]: r["component"] for r in simhash.components(simhash.links(nodes, tree_size=tree_size)).collect()}
        assert [found.get(i, i) for i in range(len(prints))] == [part.index(part[i]) for i in range(len(prints))]
    got = {r["doc_id"]: r["component"] for r in simhash.near_duplicates(docs).collect()}
    assert (got[2], got[4], got[5], got[8]) == (1, 3, 3, 8)
    assert simhash.near_duplicates(empty).count() == 0


def test_fingerprint_takes_the_majority_of_each_bit():
    words = sentence(5, 9).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(7)]
    assert simhash.fingerprint(" ".join(words).upper(), 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 7)


def test_lines_stay_once_and_other_columns_stay(spark, empty):
    line, near, other = sentence(1), sentence(1) + " end", sentence(2)
    rows = [(2, f"{line.upper()}!\n{other}"), (1, f"short line\n{line}"), (3, "short line\n" + near), (4, None), (None, line), (5, line + "\n" + line)]
    made = spark.createDataFrame([(i, t, "m") for i, t in rows], "doc_id long, text string, marks string")
    got = line_dedup.remove_repeated_lines(made, removed_col="gone")
    texts = {r["doc_id"]: (r["text"], r["gone"]) for r in got.collect()}
    assert got.columns == [*made.columns, "gone"]
    assert texts[1] == (f"short line\n{line}", 0) and texts[2] == (other, 1) and texts[4] == (None, 0) and texts[None] == (line, 0) and texts[5] == ("", 2)
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def edited(line: list[str], seed: int) -> list[str]:
    """``line`` with about one word in six inserted, deleted or replaced."""
    draw, out = random.Random(seed), list(line)
    for _ in range(draw.randint(1, 1 + len(line) // 6)):
        at = draw.randrange(len(out))
        out[at : at + draw.randint(0, 1)] = draw.choice([[], [f"new{draw.randrange(999)}"]])
    return out


def test_near_copies_of_short_and_long_lines_are_found_as_by_comparing_all_pairs(spark):
    lines = []
    for i, n in enumerate([5, 6, 9, 10, 14, 20, 40, 90, 300] * 8):
        lines += [(line := [f"{w}{random.Random(i * 1000 + at).randrange(30)}" for at, w in enumerate(sentence(i, n).split())]), edited(line, i), edited(line, -1 - i)]
    lines = [x for x in lines if len(x) >= line_dedup.FEWEST_WORDS]
    part = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if abs(len(a) - len(b)) * 5 <= max(len(a), len(b)) and plain_distance(a, b) * 5 <= max(len(a), len(b)):
                part = [part[j] if p == part[i] else p for p in part]
    expected = {min(i for i, q in enumerate(part) if q == p) for p in part}
    made = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    assert len(expected) < len(lines) / 2
    assert {r["doc_id"] for r in line_dedup.remove_repeated_lines(made).collect() if r["text"]} == expected


def plain_distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_a_line_with_the_same_words_in_another_order_hides_no_near_copy(spark):
    words = [f"{w}{i}" for i, w in enumerate(sentence(3, 20).split())]
    mixed = words[10:] + words[:10]
    for order in ([words, mixed, [*words[:-1], "end"]], [mixed, words, [*words[:-1], "end"]]):
        assert len(list(line_dedup.near_copies(order))) == 1
    made = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(mixed)), (3, " ".join([*words[:-1], "end"]))], "doc_id long, text string")
    assert [r["text"] != "" for r in line_dedup.remove_repeated_lines(made).orderBy("doc_id").collect()] == [True, True, False]


def test_short_lines_stay_once_but_only_exact_repeats_count(spark):
    made = spark.createDataFrame([(1, "Summary\n---\nsee page one"), (2, "summary:\n---\nsee page two")], "doc_id long, text string")
    assert [r["text"] for r in line_dedup.remove_repeated_lines(made).orderBy("doc_id").collect()] == ["Summary\n---\nsee page one", "---\nsee page two"]


def test_sketches_differ_in_two_bits_for_an_edit_at_most():
    lines = [sentence(i, n).split() for i, n in enumerate([5, 255, 256, 3000, 7])]
    pairs = [x for line in lines for x in (line, ["other", *line[1:]])]
    sketches = line_dedup.word_sketches(line_dedup.word_hashes("".join(f"{w} " for x in pairs for w in x).encode()), np.array([*map(len, pairs)]), 4)
    assert np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1).max() == 2


def test_lines_that_repeat_their_words_have_different_sketches():
    lines = [[a] * 20 + [b] * 20 for a, b in ("ab", "cd", "ef")] + [["a"] * 19 + ["b"] * 20]
    hashes = line_dedup.word_hashes("".join(f"{w} " for x in lines for w in x).encode())
    sketches = line_dedup.word_sketches(hashes, np.array([*map(len, lines)]), 4)
    bits = np.bitwise_count(sketches[:1] ^ sketches[1:]).sum(axis=1)
    assert bits[:2].min() > 2 * line_dedup.allowed_edits(40) and bits[2] == 1


def test_pairs_of_words_are_counted_over_all_lines(spark, tmp_path):
    texts = spark.createDataFrame([(i, f"common words\nrare{i} words{i}") for i in range(6_000)], "id long, text string")
    line_dedup.find_lines(texts).write.parquet(f"{tmp_path}/found")
    common = line_dedup.count_word_pairs(spark.read.parquet(f"{tmp_path}/found"))
    _, pairs = line_dedup.word_pairs(line_dedup.word_hashes(b"common words "), np.array([2]))
    # Half of all pairs are the common one.
    assert common[int(pairs[0]) % len(common)] == np.ceil(np.log2(line_dedup.PAIR_COUNTS / 2 + 1))


def test_keys_take_few_bytes_and_bring_near_copies_together(spark):
    lines = [" ".join(f"{w.lower()}{i}x{at}" for at, w in enumerate(sentence(i, 22).split())) for i in range(2_000)]
    texts = spark.createDataFrame([(i, f"{line}\n{line} end") for i, line in enumerate(lines)], "id long, text string")
    dealt = line_dedup.deal_keys(texts, np.zeros(line_dedup.PAIR_COUNTS, np.uint8), 4).cache()
    keys, size = dealt.select(F.sum(F.octet_length("keys")) / 4, F.sum(sum(F.octet_length(c) for c in line_dedup.DEALT_COLUMNS))).first()
    assert keys == 2 * 9 * len(lines) and size / keys <= 32
    pairs = {frozenset(r) for r in line_dedup.candidate_pairs(dealt, 4).collect()}
    assert pairs == {frozenset(xxhash.xxh64_intdigest(x) - (1 << 63) for x in (line, f"{line} end")) for line in lines}


def test_words_hash_alike_wherever_they_stand():
    words = [*WORDS, "é", "ß" * 300, "λόγος", *WORDS]
    hashes = line_dedup.word_hashes("".join(f"{w} " for w in words).encode()).tolist()
    assert hashes[: len(WORDS)] == hashes[-len(WORDS) :]
    assert len(set(hashes)) == len(set(words))


def test_lines_normalize_alike_with_and_without_rare_characters():
    line = "".join(map(chr, range(256))) + " Été_ÀÉ x²½"
    assert line_dedup.normalize(line) == line_dedup.normalize(line + "“")


def test_passages_are_found_as_by_looking_at_every_window(spark, docs):
    items = [("b", sentence(7, 30_000)[:400]), ("a", "quiet Lantern"), (None, "harbor"), ("c", None), ("d", "...")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    words = lambda t: decontaminate.WORD.findall(decontaminate.lower_ascii(t or ""))
    for most in (1_000_000, 1):
        for r in docs.select("text", decontaminate.find_passages(benchmark, F.col("text"), most=most).alias("f")).collect():
            text, hits, named = words(r["text"]), set(), set()
            for item, of in items:
                w = words(of)
                n = min(10, len(w))
                for k in range(len(w) - n + 1 if n else 0):
                    for i in range(len(text) - n + 1):
                        if text[i : i + n] == w[k : k + n]:
                            hits |= set(range(i, i + n))
                            named |= {item} - {None}
            assert (r["f"]["n_words"], set(r["f"]["hits"]), set(r["f"]["items"])) == (len(text), hits, named)


def test_languages_of_held_out_texts(spark, docs, empty):
    other = "fluss stein ruhig laterne morgen kupfer fenster garten brief winter silber".split()
    rows = [(i, sentence(i, 20), "en") for i in range(20)] + [(i + 20, " ".join(random.Random(i).choices(other, k=20)), "de") for i in range(20)] + [(99, None, "en"), (98, "x", None)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tries = spark.createDataFrame([("Der Laternenmorgen",), ("stony rivers",), ("12 ² !",), (None,)], "text string")
    assert [r[0] for r in tries.select(language_id.identify(spark, F.col("text"), model)["lang"]).collect()] == ["de", "en", "und", "und"]
    assert {r[0] for r in docs.select(language_id.identify(spark, F.col("text"), language_id.train(empty))["lang"]).collect()} == {"und"}


def test_repeated_words_and_trees_with_a_falling_feature():
    for seed in range(50):
        words = random.Random(seed).choices("abcd", k=seed % 25)
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert quality.measure(" ".join(words))[4] == len(inside)
    draw = np.random.default_rng(1)
    rows = draw.random((3000, 2))
    forest = boosted_trees.train(rows, (rows[:, 1] > 0.5) ^ (draw.random(3000) < 0.1), {0: -1, 1: 1})
    assert ((forest.score(rows) > 0.5) == (rows[:, 1] > 0.5)).mean() > 0.95
    line = np.linspace(0, 1, 200)
    for fixed in (0.2, 0.5, 0.8):
        assert (np.diff(forest.score(np.stack([line, np.full(200, fixed)], 1))) <= 1e-12).all()
        assert (np.diff(forest.score(np.stack([np.full(200, fixed), line], 1))) >= -1e-12).all()


def test_main_text_without_surroundings(spark):
    """Made-up pages."""
    page = "<nav><a href=x>Home</a></nav><article><h1>Head</h1><p>One &amp; <b>t</b>wo.<br>Three <p>Four{}.</article><div class=comments><p>I liked it.</div><footer>End</footer>"
    pages = spark.createDataFrame([(i, page.format(" " + sentence(i))) for i in range(50)] + [(50, None), (51, "")], "page_id long, html string")
    forest = html_text.train_extractor(pages)
    got = {r[0]: r[1] for r in pages.select("page_id", html_text.extract(spark, F.col("html"), forest)).collect()}
    assert got == {**{i: f"Head One & two. Three Four {sentence(i)}." for i in range(50)}, 50: "", 51: ""}
    story, menu, foot = f"<p>{sentence(99)}.</p>", "<ul class=menu><li><a href=/>Home</a></li></ul>", "<footer>End</footer>"
    wrapped = {
        "form around the page": f"<form>{menu}<article>{story}</article>{foot}</form>",
        "form around an unmarked text": f"<form>{menu}<div>{story}</div>{foot}</form>",
        "column named after its sidebar": f"<div class='with-sidebar'>{menu}<div class=content>{story}</div><div class=sidebar>Buy</div></div>{foot}",
        "three elements around the page": f"<div><div><div>{menu}<article>{story}</article>{foot}</div></div></div>",
        "drawings without content": f"<svg/>{menu}<article><svg class='i' />{story}</article>{foot}",
    }
    for name, text in zip(wrapped, html_text.main_texts(wrapped.values(), forest)):
        assert text == f"{sentence(99)}.", name
    replies = f"<article><p>Short.</p></article><div class=comments><div class=text>{story}</div></div>"
    assert html_text.main_texts([replies], forest) == ["Short."]


def test_main_text_of_long_pages_and_of_no_page(spark):
    """Made-up pages."""
    rows = spark.createDataFrame([], "page_id long, html string")
    forest = html_text.train_extractor(rows)
    assert rows.select(html_text.extract(spark, F.col("html"), forest)).collect() == []
    page = "<nav>Home</nav><article>{}</article>"
    usual = spark.createDataFrame([(i, page.format(f"<p>{sentence(i)}.</p>" * 3)) for i in range(50)], "page_id long, html string")
    rows = spark.createDataFrame([(1, page.format("<p>One line.</p>" * 50_000))] * 2, "page_id long, html string")
    texts = [r[0] for r in rows.select(html_text.extract(spark, F.col("html"), html_text.train_extractor(usual))).collect()]
    assert texts == [" ".join(["One line."] * 50_000)] * 2


def test_pseudonyms_keep_formats_and_links(spark):
    """Made-up personal data."""
    values = ["ann.lee@mail.example.com", "4111111111111111", "192.0.2.17", "+1 (017) 555-7713", "1985-02-28"]
    rows = spark.createDataFrame([(f"a {v}, b {v}.",) for v in values] + [(None,), ("2021-02-30 is no day",)], "text string")
    got = [r[0] for r in rows.select(pseudonyms.pseudonymize(F.col("text"), "key")).collect()]
    for value, r in zip(values, got):
        first, second = r["text"][2:-1].split(", b ")
        assert first == second != value and len(r["text"].split()) == len(f"a {value}, b {value}.".split()) and r["n_found"] == 2
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(got[1]["text"][2:18]))) % 10 == 0
    assert got[5]["text"] is None and got[6]["text"] == "2021-02-30 is no day"


def test_only_numbers_with_a_right_check_digit_are_cards(spark):
    """Made-up numbers: a card, the same with another last digit, a time in milliseconds."""
    texts = ["4111111111111111", "4111111111111112", "4111 1111 1111 1112", "1700000000001"]
    rows = spark.createDataFrame([(f"no {x}.",) for x in texts], "text string")
    got = [r[0] for r in rows.select(pseudonyms.pseudonymize(F.col("text"), "key")).collect()]
    assert [(r["text"] == f"no {x}.", r["n_found"]) for x, r in zip(texts, got)] == [(False, 1), (True, 0), (True, 0), (True, 0)]


def test_national_phones_and_other_dates_keep_their_form(spark):
    """Made-up personal data."""
    forms = {
        "(743) 555-3824": r"\(\d{3}\) \d{3}-\d{4}", "743-555-3824": r"\d{3}-\d{3}-\d{4}", "030 5550 1234": r"\d{3} \d{4} \d{4}",
        "31.12.1985": r"\d\d\.\d\d\.\d{4}", "12/31/1985": r"(0\d|1[0-2])/(1[3-9]|[23]\d)/\d{4}", "3/4/1985": r"\d+/\d+/\d{4}",
        "12 March 1985": r"\d+ [A-Z][a-z]+ \d{4}", "Mar 12th, 1985": r"[A-Z][a-z]{2} \d+, \d{4}",
    }
    rows = spark.createDataFrame([(f"on {x}, or",) for x in forms] + [("version 1.2.3, 10-20 of 300, in May 1985",)], "text string")
    got = [r[0] for r in rows.select(pseudonyms.pseudonymize(F.col("text"), "key")).collect()]
    for (value, form), r in zip(forms.items(), got):
        assert re.fullmatch(f"on {form}, or", r["text"]) and value not in r["text"] and r["n_found"] == 1, (value, r)
    assert got[-1]["n_found"] == 0


def test_samples_hold_the_ids_with_the_smallest_hashes(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 500 == 0, "de").when(F.col("id") % 7 > 0, "en").alias("lang"))
    rows = rows.unionByName(rows)
    for most in (1, 50, 5_000):
        for by in (None, "lang"):
            hashed = rows.distinct().select("doc_id", F.xxhash64("doc_id"), F.col(by) if by else F.lit("")).dropna().collect()
            exp = [i for value in {r[2] for r in hashed} for _, i in sorted((h, i) for i, h, v in hashed if v == value)[:most]]
            got = Counter(r["doc_id"] for r in sample_by_hash(rows, "doc_id", most, by).collect())
            assert got == Counter(exp + exp)


def test_endless_addresses_do_not_stop_pseudonyms(spark):
    """Made-up addresses with far more dots than a domain name can have."""
    long = [f"a@{'.'.join('b' * 20_000)}", f"{'.'.join('a' * 20_000)}@", "x" * 200_000]
    rows = spark.createDataFrame([(f"{t} ann@example.org",) for t in long], "text string")
    got = [r[0]["text"] for r in rows.select(pseudonyms.pseudonymize(F.col("text"), "key")).collect()]
    assert [g.rsplit(" ", 1)[0] for g in got] == long and not any("ann@example.org" in g for g in got)


def test_sketches_of_different_widths_differ_in_at_most_two_bits_per_edit():
    for size in (38, 41, 79, 82, 120):
        words = sentence(size, size).split()
        for seed in range(20):
            other = edited(words, seed)
            sizes = np.array([len(words), len(other)])
            hashes = line_dedup.word_hashes("".join(f"{w} " for w in words + other).encode())
            sketches = line_dedup.word_sketches(hashes, sizes, line_dedup.SKETCH, line_dedup.sketch_width(sizes))
            bits = line_dedup.differing_bits(sketches[:1], sketches[1:], line_dedup.sketch_width(sizes.min(keepdims=True)))
            assert bits[0] <= 2 * line_dedup.edit_distance(words, other)


def test_walking_from_edit_to_edit_never_finds_fewer_edits_than_there_are():
    found = 0
    for seed in range(200):
        draw = random.Random(seed)
        a = [str(draw.randrange(9)) for _ in range(draw.randrange(1, 60))]
        b = edited(a, seed) if seed % 2 else [str(draw.randrange(9)) for _ in range(draw.randrange(1, 60))]
        distance = line_dedup.edit_distance(a, b)
        assert not line_dedup.turns_into(np.array(a), np.array(b), distance - 1)
        found += line_dedup.turns_into(np.array(a), np.array(b), distance + 2)
    assert found > 80
