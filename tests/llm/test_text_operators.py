"""Text operators against plain Python versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import byte_bpe, language_model, near_duplicates, token_files
from ledgerlens.llm.contamination import benchmark_matches, contamination_report
from ledgerlens.llm.language_model import SYMBOLS, node_probabilities, text_scores
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.repeated_lines import remove_repeated_lines
from ledgerlens.workspace import run_dir

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
TWIN = "a"
while len(TWIN) < 1024:  # polynomials modulo 2**64 can't tell this word from the one with a and b swapped
    TWIN += TWIN.translate({97: "b", 98: "a"})
TWINS = [TWIN, TWIN.translate({97: "b", 98: "a"})]
ODD = [
    None, "", " ", "   ", "\n\n", "one", "One", "a  b   c \n\n d\t e", "it's we'll x y　 z", "à  é à\n",
    *TWINS, *(f"{x} {x}x one two three four five six seven eight nine" for x in TWINS),
    "\x00\x1c\x85 a\x1c b", "<unk> ▁ <s> <|endoftext|>", "x" * 5000 + " y" * 4000, "日本語 テキスト 123", "😀😀 !!",
]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd ones, exact copies, and copies with a few words changed."""
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    out = list(ODD)
    for _ in range(12):
        base = [draw.choice(vocabulary) for _ in range(draw.choice([12, 60, 200]))]
        for changes in (0, 0, 1, 3, 8, 20):
            copy = list(base)
            for _ in range(changes * len(base) // 200):
                copy[draw.randrange(len(copy))] = "New"
            out.append(" ".join(copy))
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, x, "clash", "clash") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, signature string").repartition(3)


def test_ids_are_those_of_the_rank_file_and_decode_to_the_text(documents, texts):
    ranks = {x: i for i, x in enumerate(byte_bpe.read_ranks(byte_bpe.rank_file()))}
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
    ids = documents.select("doc_id", byte_bpe.encode_texts(F.col("text"), byte_bpe.rank_file()).alias("ids"))
    rows = ids.select("*", byte_bpe.decode_ids(F.col("ids"), byte_bpe.rank_file()).alias("bytes")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode()


def test_token_files_give_back_all_ids_in_order(spark, documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    target = run_dir(spark, "test")
    token_files.write_token_files(documents, target, path, end_id=2)
    rows = token_files.read_token_files(spark, target).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    some = token_files.read_token_files(spark, target, doc_ids=[5, 999]).collect()
    assert [(x.doc_id, bytes(x.ids)) for x in some] == [(5, bytes(rows[5].ids))]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_are_those_of_all_pairs(documents, texts, size):
    sets = []
    for text in texts:
        words = SPACED.findall(lower(text))
        runs = zip(*(words[i:] for i in range(size))) if len(words) >= size else [tuple(words)] * bool(words)
        sets.append(set(runs))
    group = list(range(len(sets)))
    for _ in sets:
        for a, b in ((a, b) for a in range(len(sets)) for b in range(a)):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
        if all(group[x] == x for x in group):
            break
    found = {x.doc_id: x for x in near_duplicate_groups(documents, words_per_shingle=size).collect()}
    assert {i: (x.n_shingles, x.component_id, x.kept) for i, x in found.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)
    }


def test_pairs_just_below_the_threshold_need_no_full_sets(spark, monkeypatch):
    """Made-up variants of one text: each pair has about 0.7 of its words in common, too few for a link."""
    draw, confirmed, compared = random.Random(6), near_duplicates.confirmed, []
    base = [f"w{i}" for i in range(300)]
    texts = []
    for n in range(60):
        own = set(draw.sample(range(300), 13))
        texts.append(" ".join(f"own{n}x{i}" if i in own else w for i, w in enumerate(base)))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "confirmed", counted)
    assert near_duplicate_groups(table, words_per_shingle=2).where("kept").count() == len(texts)
    assert sum(compared) < len(texts)


def test_the_last_round_only_compares_what_no_link_has_joined(spark, monkeypatch):
    """Made-up variants of one text, more or less changed: links join most of them, but only half of all pairs."""
    draw, confirmed, compared = random.Random(19), near_duplicates.confirmed, []
    texts = []
    for n in range(100):
        own = set(draw.sample(range(300), draw.randint(4, 14)))
        texts.append(" ".join(f"own{n}x{i}" if i in own else f"w{i}" for i in range(300)))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "confirmed", counted)
    groups = near_duplicate_groups(table, words_per_shingle=2).groupBy("component_id").count()
    assert groups.agg(F.max("count")).first()[0] > 90
    assert compared[-1] < len(texts)


def test_later_copies_of_three_lines_go(spark):
    rows = [
        (1, "a\nb\nc\nd"), (2, "x\n b \n\nc\nd\ny"), (3, "a\nb\nq"), (4, None), (5, ""), (6, "\n \n\t"),
        (7, "a\nb\nc\nd"), (8, "r\nr\nr\nr\nr\nr\nr"),
    ]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id")
    assert [(x.doc_id, x.text, x.n_removed) for x in found.collect()] == [
        (1, "a\nb\nc\nd", 0), (2, "x\n\ny", 3), (3, "a\nb\nq", 0), (4, None, 0), (5, "", 0), (6, "\n \n\t", 0),
        (7, "", 4), (8, "r\nr\nr", 4),
    ]


def test_later_copies_of_whole_texts_of_one_or_two_lines_go(spark):
    rows = [(1, "a"), (2, " a\n"), (3, "a\nb"), (4, "a\n\nb "), (5, "b\na"), (6, "a\nb\nc"), (7, "b"), (8, "a")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id")
    assert [(x.text, x.n_removed) for x in found.collect()] == [
        ("a", 0), ("", 1), ("a\nb", 0), ("", 2), ("b\na", 0), ("a\nb\nc", 0), ("b", 0), ("", 1),
    ]


def test_benchmark_passages_are_found_word_by_word(spark, documents, texts):
    items = [
        (1, " ".join(texts[-1].split()[3:18])), (2, texts[20].upper()), (3, "one"), (4, None), (5, "!?"), (1, texts[30]),
        (6, "never seen words at all"), (None, "123"),
    ]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for i, text in items:
        words = word.findall(lower(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(i)
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {x.doc_id: x for x in contamination_report(documents, table).collect()}
    for i, text in enumerate(texts):
        words, hit, ids = word.findall(lower(text)), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    ids |= own
                    hit |= set(range(k, k + size))
        expected = (len(words), len(hit), sorted(str(x) for x in ids if x is not None))
        assert (found[i].n_words, found[i].n_hit, found[i].items) == expected


def test_words_near_each_other_match_in_any_order(spark):
    docs = spark.createDataFrame([(1, "red x blue y green"), (2, "green red z z z z blue")], "doc_id long, text string")
    items = spark.createDataFrame([(9, "blue green red")], "item_id long, text string")
    matches, _ = benchmark_matches(docs, items, window=3, distance=5)
    assert [(x.doc_id, x.item_id, [tuple(s) for s in x.spans]) for x in matches.collect()] == [(1, 9, [(0, 4)])]


def test_word_counts_behind_the_language_model(documents, texts):
    train = F.col("doc_id") % 3 != 0
    tokens = [[*SPACED.findall(lower(x)), None] for x in texts]
    counts = Counter(w for i, x in enumerate(tokens) if i % 3 for w in x)
    n, v = sum(counts.values()), len(counts)
    rows = text_scores(documents, train).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert row.score < 0


def test_symbol_probabilities_of_each_context_add_up_to_one():
    contexts = {0x010203: {5: 3, 7: 1}, 0x010277: {5: 2}, 0x010999: {}, 0x040506: {9: 4}}
    nodes = sorted((c << 8 | s, seen.get(s, 0)) for c, seen in contexts.items() for s in range(SYMBOLS))
    keys, counts = np.array([x for x, _ in nodes], np.uint64), np.array([n for _, n in nodes])
    sums = node_probabilities(keys, counts, 3).reshape(len(contexts), SYMBOLS)
    assert np.allclose(sums.sum(axis=1), 1, rtol=1e-9) and sums.min() > 0


def test_words_like_those_learnt_score_higher_than_their_letters_shuffled(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice(["ti", "on", "er", "ha", "st"]) for _ in range(3))
    texts = [" ".join(word() for _ in range(80)) for _ in range(60)]
    shuffled = [" ".join("".join(draw.sample(w, len(w))) for w in x.split()) for x in texts[:20]]
    table = spark.createDataFrame(list(enumerate(texts + shuffled)), "doc_id long, text string")
    scores = {x.doc_id: x.score for x in text_scores(table, F.col("doc_id").between(20, 59)).collect()}
    assert all(scores[i] > scores[60 + i] for i in range(20))


def test_learnt_texts_score_higher_than_their_words_shuffled(spark):
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("abcdefghij") for _ in range(4)) for _ in range(60)]
    texts = [" ".join(draw.choice(vocabulary) for _ in range(40)) for _ in range(20)]
    shuffled = [" ".join(draw.sample(x.split(), 40)) for x in texts]
    table = spark.createDataFrame(list(enumerate(texts + shuffled)), "doc_id long, text string")
    scores = {x.doc_id: x.score for x in text_scores(table, F.col("doc_id") < 20).collect()}
    assert all(scores[i] > scores[20 + i] + 1 for i in range(20))


@pytest.mark.parametrize("between", ["bcdef", "bcdefg"])
def test_a_byte_six_or_seven_places_back_tells_the_next_one(spark, between):
    rows = [f"1{between}2", f"3{between}4"] * 10 + [f"1{between}2", f"1{between}4"]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    scores = {x.doc_id: x.score for x in text_scores(table, F.col("doc_id") < 20).collect()}
    assert scores[20] > scores[21] + 0.5


def test_scores_do_not_depend_on_how_texts_are_dealt(documents, monkeypatch):
    train = F.col("doc_id") % 3 != 0
    whole = {x.doc_id: x for x in text_scores(documents, train).collect()}
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 5000)
    dealt = {x.doc_id: x for x in text_scores(documents, train).collect()}
    assert whole.keys() == dealt.keys()
    for i, row in whole.items():
        assert row[:4] == dealt[i][:4]
        assert np.allclose(row[4:], dealt[i][4:], rtol=1e-5)


def test_empty_tables_give_empty_results(spark, documents):
    none, items = documents.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert near_duplicate_groups(none).count() == 0
    assert remove_repeated_lines(none).count() == 0
    assert contamination_report(none, items).count() == 0
    assert text_scores(none, F.lit(True)).count() == 0
