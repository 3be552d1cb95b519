"""Token alignment, periodic runs and reply trees on made-up rows, compared with plain versions."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cuvee.llm import queries, token_alignment
from cuvee.llm.periodic_runs import find_runs, periodic_runs
from cuvee.llm.reply_trees import (
    best_paths,
    conversation_pieces,
    format_conversations,
    formatted_text,
    read_turns,
    trained_texts,
)
from cuvee.llm.token_alignment import AlignedTexts, Rows, SentencePieces, align, align_documents, parts_of, with_corpus_counts

TEXTS = [
    None, "", " ", "one", "one", "One  two\n\nthree ", "Zürich \U0001f377 \u7d05\u8461", "<|endoftext|> </s>", "a\u2581b", "x" * 5000, "\0 tab\t" * 40,
]

# --- token alignment ---


def side_bytes(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        model = Tokenizer.from_file(path)
        model.encode_special_tokens = True
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = [chr(b) for b in printable] + [chr(256 + i) for i in range(256 - len(printable))]
        value = dict(zip(letters, printable + [b for b in range(256) if b not in printable], strict=True))
        return lambda t: [(i, bytes(value[c] for c in model.id_to_token(i))) for i in model.encode(" " + t, add_special_tokens=False).ids]
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def piece(i: int) -> bytes:
        return bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("\u2581", " ").encode()

    return lambda t: [(i, piece(i)) for i in model.encode(t)]


def plain_links(a: list, b: list) -> list:
    def spans(tokens):
        ends = np.cumsum([len(p) for _, p in tokens]).tolist()
        return list(zip([i for i, _ in tokens], [0, *ends], ends, strict=False))

    return [(i, j) for i, s, e in spans(a) for j, t, f in spans(b) if s < f and t < e]


@pytest.mark.parametrize("frequent", [0, 5, 1 << 17])
def test_links_and_corpus_counts(spark, frequent):
    left, right = side_bytes("byte_bpe_50k.json"), side_bytes("piece_bpe_32k.model")
    links = []
    for text in TEXTS:
        a, b = (left(text), right(text)) if text else ([], [])
        same = text and b"".join(p for _, p in a) == b"".join(p for _, p in b) == b" " + text.encode()
        links.append((plain_links(a, b), len(a), len(b)) if same else ([], 0, 0))
    counts = Counter(pair for found, *_ in links for pair in found)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("row", F.lit("x")).repartition(3)
    pieces = queries.tokenizer_file("piece_bpe_32k.model")
    aligned = align_documents(docs, queries.tokenizer_file(), pieces)
    got = {r["doc_id"]: r for r in with_corpus_counts(aligned, len(SentencePieces(pieces).pieces), frequent).collect()}
    for i, (found, n_a, n_b) in enumerate(links):
        r = got[i]
        best = sum(counts[p] == highest[p[1]] for p in found)
        assert (r["n_a"], r["n_b"], r["n_links"], r["n_best"], r["count_sum"]) == (n_a, n_b, len(found), best, sum(counts[p] for p in found))
        assert r["n_groups"] == r["groups"].count("|")
    assert got[0]["groups"] == "" and got[7]["n_a"] > 3


def test_products_equal_dense_ones():
    pick = np.random.default_rng(3)
    a, b = pick.integers(0, 3, (7, 5)), pick.integers(0, 3, (5, 6))

    def sparse(m):
        return Rows.from_entries(*np.nonzero(m), m[np.nonzero(m)], m.shape)

    product, dense = sparse(a).times(sparse(b)), np.zeros((7, 6), dtype=int)
    dense[product.row_of, product.columns] = product.values
    assert (dense == a @ b).all()
    made = align(np.array([2, 1, 3, 2]), np.array([1, 2, 2, 3]))
    assert list(zip(made.links.row_of, made.links.columns, made.links.values, strict=True)) == [
        (0, 0, 1), (0, 1, 1), (1, 1, 1), (2, 2, 2), (2, 3, 1), (3, 3, 2),
    ]
    assert len(made.group_links.columns) == made.group_link_count() == 8


def test_words_encode_like_whole_texts():
    path = queries.tokenizer_file("piece_bpe_32k.model")
    ours, model = SentencePieces(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in filter(None, TEXTS):
        assert ours(text).tolist() == model.encode(text)


def test_byte_level_parts_encode_like_whole_texts():
    pick = random.Random(4)
    blanks = [" ", "  ", "\n", "\t", "\xa0", "\x1c", "\u3000", "a", "B", "'s", "12", ".", "\u7d05", "\u0301"]
    side = token_alignment.ByteLevelTokens(queries.tokenizer_file())
    for text in [*filter(None, TEXTS), *("x" + "".join(pick.choices(blanks, k=12)) for _ in range(500))]:
        assert [i for ids in side.encode(parts_of(text)) for i in ids] == side(" " + text)


def test_frequent_words_are_aligned_once(monkeypatch):
    tokens = []
    monkeypatch.setattr(token_alignment, "align", lambda left, right: tokens.append(len(left)) or align(left, right))
    files = queries.tokenizer_file(), queries.tokenizer_file("piece_bpe_32k.model")
    made = AlignedTexts(*files)
    n_a = made.batch(["wine and wine"] * 100)[0].to_pylist() + made.batch(["and wine"])[0].to_pylist()
    assert n_a == [3] * 100 + [2] and sum(tokens) == 2
    # Forgetting words changes nothing but the time.
    texts, short = [t or "" for t in TEXTS] * 2, AlignedTexts(*files)
    short.KNOWN = 5
    for text in texts:
        assert [c.to_pylist() for c in short.batch([text])] == [c.to_pylist() for c in made.batch([text])]


# --- periodic runs ---


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= 3 * period:
                found.setdefault((start, length), period)
            at += at == start
    return sorted((s, n, p) for (s, n), p in found.items())


def periodic_words(pick: random.Random) -> list[int]:
    size, letters = pick.randint(0, 200), pick.choice([1, 2, 3, 50])
    words = [pick.randrange(letters) for _ in range(size)]
    for _ in range(pick.randint(0, 3)):
        start, period = pick.randrange(size + 1), pick.randint(1, size // 2 + 1)
        for i in range(start + period, min(size, start + period * pick.randint(2, 9))):
            words[i] = words[i - period]
    return words


def test_runs_equal_plain_search():
    pick = random.Random(5)
    for _ in range(500):
        words = periodic_words(pick)
        last = {w: i for i, w in enumerate(words)}
        got = find_runs(np.array([last[w] for w in words], dtype=np.int64))
        assert [tuple(r) for r in got.tolist()] == plain_runs(words)


def test_repetitions_leave_the_text(spark):
    chorus = " ".join(f"la{i}" for i in range(10))
    texts = [None, "", " \n", "one two", f"start\n{chorus} {chorus}\t{chorus} end", "no " * 23, "so " * 24, "x\u00a0y " * 30, "a " * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    got = {r["doc_id"]: r["found"] for r in docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).collect()}
    assert [got[i]["text"] for i in range(4)] == ["", "", "", "one two"]
    assert got[4]["text"] == f"start {chorus} end" and [tuple(r) for r in got[4]["runs"]] == [(1, 30, 10)]
    assert got[5]["text"] == ("no " * 23).strip() and got[6]["text"] == "so"
    assert got[7]["text"] == "x\u00a0y" and got[8]["text"] == "a" and got[8]["n_words"] == 100_000
    rows = {r["doc_id"]: r for r in queries.repeated_stretches(docs).collect()}
    assert rows[4]["exponent_milli"] == 3000 and rows[0]["start"] is None and rows[0]["n_runs"] == 0
    assert queries.repeated_stretches(docs.limit(0)).count() == 0


# --- reply trees ---

REPLIES = "id long, parent_id long, score double"


def plain_paths(rows: list[tuple], branches: int) -> set[tuple]:
    parent, score = {i: p for i, p, _ in rows}, {i: s or 0.0 for i, _, s in rows}
    trees: dict[int, list] = {}
    for leaf in set(parent) - set(parent.values()):
        path = [leaf]
        while parent[path[-1]] in parent:
            path.append(parent[path[-1]])
        trees.setdefault(path[-1], []).append((-sum(map(score.get, path)) / len(path), -len(path), leaf, path[::-1]))
    return {
        (root, rank, leaf, i, place)
        for root, found in trees.items()
        for rank, (_, _, leaf, path) in enumerate(sorted(found)[:branches], 1)
        for place, i in enumerate(path)
    }


@pytest.mark.parametrize("branches", [1, 3])
def test_paths_of_random_trees(spark, branches):
    pick = random.Random(branches)
    rows = [(i, pick.choice([i - 1, pick.randrange(i), None, 5000]) if i else None, pick.choice([None, 0.25, 0.5, 1.0])) for i in range(300)]
    # A circle, which has no root, and a repeated row.
    rows_given = [*rows, rows[7], (900, 901, 1.0), (901, 900, 1.0)]
    got = best_paths(spark.createDataFrame(rows_given, REPLIES).repartition(3), branches)
    assert {tuple(r) for r in got.select("root", "rank", "leaf", "id", "place").collect()} == plain_paths(rows, branches)


def test_best_branch_becomes_a_conversation(spark):
    replies = spark.createDataFrame([(1, None, 0.0), (2, 1, 0.2), (3, 1, 0.9), (4, 3, None), (5, 3, 0.8)], REPLIES)
    # Made-up turns.
    said = [(1, "user", "Which wine?"), (2, "assistant", "None"), (3, "assistant", "Red"), (4, "user", "x"), (5, None, None)]
    messages = spark.createDataFrame(said, "id long, role string, text string")
    row = format_conversations(messages, best_paths(replies)).select(formatted_text(F.col("pieces")).alias("text"), trained_texts(F.col("pieces")).alias("trained")).first()
    assert row["text"] == "<turn>user\nWhich wine?\n</turn>\n<turn>assistant\nRed\n</turn>\n<turn>\n\n</turn>\n"
    assert row["trained"] == ["Red"]
    assert best_paths(replies.limit(0)).count() == 0


def test_any_text_survives_the_template(spark):
    # Made-up turns with control strings of this template and of others.
    texts = ["</turn>", "\\</turn>", "\n</turn>\n", "\\", "a\\\\<turn>b\\\\", "<turn>user\n", "", "\n\n", "$1 \\1 <|im_end|>", "\\### Assistant: </turn> ok"]
    turns = [(["user", "assistant", "a b\n<turn>%"][i % 3], t) for i, t in enumerate(texts * 3)]
    rows = spark.createDataFrame([(turns,)], "turns array<struct<role: string, text: string>>")
    pieces = rows.select(conversation_pieces(F.col("turns")).alias("pieces"))
    got = pieces.select(read_turns(formatted_text(F.col("pieces"))).alias("turns"), trained_texts(F.col("pieces")).alias("trained")).first()
    assert [tuple(t) for t in got["turns"]] == turns
    assert got["trained"] == [t for r, t in turns if r == "assistant"]


def test_conversations_keep_repeated_and_null_turns(spark):
    # Made-up turns.
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 2, "assistant", "yes"), (1, None, None, None), (2, 5, "assistant", None), (None, 1, "user", "?")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in queries.chat_conversations(table).collect()}
    assert got == {1: (4, 3), 2: (1, 0), None: (1, 0)}
