"""Conversations as training windows and as a trie of prefixes, and tokens of two tokenizers, against plain versions of the same rules."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest

from tillsight.llm import chat_format, prefix_trie, token_alignment

SCHEMA = "conv_id long, turn long, role string, text string, window int, depth string"


def turns(spark, rows):
    """Turns with columns that clash with names the operations use."""
    return spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    # Made-up chat turns, some of which hold the template's own control strings.
    said = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|> <\\\\|", "", None, "<", "é漢😀 <nl>", "word " * 900, "a\nb"]
    chats = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant")[t % 2], f"{c} {said[(c + t) % 8]}" if (c + t) % 3 else said[(c + t) % 8])
             for c in range(12) for t in range(c)]
    long = [(99, t, ("user", "assistant")[t % 2], f"turn {t} " + "talk " * (t % 40)) for t in range(-3, 700)]
    return chats + long + [(50, None, None, "no turn"), (50, 1, "odd\nrole<nl><\\nl>", "x"), (50, 1, "odd\nrole<nl><\\nl>", "x"), (None, 0, "assistant", "nobody")]


def by_conversation(rows):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [said[2:] for said in sorted(found[conv])] for conv in found}


def test_windows_read_back_as_the_conversations(spark, rows):
    got = {r.conv_id: r for r in chat_format.format_digests(turns(spark, rows), budget=400, history=100).collect()}
    want = by_conversation(rows)
    assert got.keys() == want.keys()
    for conv, said in want.items():
        learnt = "".join(text for role, text in said if role == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in said).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(said), len(learnt))
        assert got[conv].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_windows_keep_to_the_budget_and_repeat_what_came_before(spark, rows):
    long = [(99, -4, "system", "be kind")] + [row for row in rows if row[0] == 99]
    windows = sorted(chat_format.format_windows(turns(spark, long), budget=400, history=100).collect(), key=lambda r: r.window)
    assert len(windows) > 10 and all(r.n_tokens <= 400 for r in windows)
    seen = []
    for r in windows:
        said = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", r.text, re.DOTALL)
        assert said[0] == ("system", "be kind")
        repeated = said[1 : r.n_repeated]
        assert not repeated or seen[-len(repeated) :] == repeated
        new = said[r.n_repeated :]
        assert [r.text[s.start : s.end] for s in r.loss] == [text for role, text in new if role == "assistant"]
        seen += new
    assert len(seen) == len(long) and sum(r.n_repeated > 1 for r in windows) > 5


def plain_trie(conversations):
    members, below = defaultdict(list), defaultdict(set)
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
            if depth:
                below[said[: depth - 1]].add(said[:depth])
    nodes, leaves, saved = set(), {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] = sum(leaves[longer] for longer in below[prefix]) or 1
        saved[prefix] = sum(saved[longer] for longer in below[prefix]) + ((len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0)
        ends = ",".join(str(conv) for conv in sorted(members[prefix]) if len(conversations[conv]) == len(prefix))
        nodes.add((min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]), len(below[prefix]),
                   leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.mark.parametrize("cells", [1 << 12, 1 << 7])
def test_trie_equals_one_built_in_memory(spark, rows, monkeypatch, cells):
    """Also with a sketch so small that it proves little."""
    monkeypatch.setattr(prefix_trie, "CELLS", (cells, cells))
    shared = [(1000 + c, t, "user", f"common {t}" if t <= c % 7 else f"own {c}") for c in range(60) for t in range(c % 9)]
    given = [row for row in rows if row[0] is not None] + shared
    conversations = {conv: tuple(said) for conv, said in by_conversation(given).items()} | {1000: (), 7000: (), 7001: ()}
    listed = spark.createDataFrame([(1000,), (7000,), (7001,), (99,)], "conv_id long")
    got = prefix_trie.prefix_trie(turns(spark, [*given, (None, 0, "user", "nobody")]), listed).collect()
    assert Counter(map(tuple, got)) == Counter(plain_trie(conversations))


def test_no_conversations(spark):
    none = turns(spark, [(1, 1, "user", "x")]).filter("false")
    assert chat_format.format_digests(none).count() == 0
    assert prefix_trie.prefix_trie(none).count() == 0


def plain_alignment(first, second, text):
    """Links and groups of one text, byte by byte."""
    sides = []
    for side in (first, second):
        ids = side.encode(" " + text)[0].tolist() if text else []
        sides.append([(i, n) for n, i in enumerate(ids) for _ in side.bytes[i]])
        if b"".join(side.bytes[i] for i in ids) != (" " + text).encode():
            return [], ""
    a, b = sides
    links = [(x, y) for (x, _), (y, _) in dict.fromkeys(zip(a, b))]
    cuts = [at for at in range(1, len(a) + 1) if all(at == len(side) or side[at] != side[at - 1] for side in sides)]
    groups = ["|".join(",".join(str(i) for i, _ in dict.fromkeys(side[begin:end])) for side in sides) for begin, end in zip([0, *cuts], cuts)]
    return links, ";".join(groups)


def test_token_alignment_equals_a_byte_by_byte_one(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    first, second = token_alignment.ByteLevelTokens(paths[0]), token_alignment.PieceTokens(paths[1])
    texts = ["", None, "the cat, the dog", "é漢字😀 naïve  two   blanks\n\nlines \t end ", " <|endoftext|> <s> <0x41>", "a ▁ b", "▁", "x" * 5000, "the 漢字 " * 300,
             "the cat, the dog", " odd　blanks \x00 \r\n"]
    plain = [plain_alignment(first, second, text or "") if text else ([], "") for text in texts]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, links int")
    n_docs = Counter(link for links, _ in plain for link in set(links))
    best = {a: max(n for (x, _), n in n_docs.items() if x == a) for a, _ in n_docs}
    aligned = token_alignment.align_tokens(docs, *paths).cache()
    for at_once in (10**6, 5):
        got = {r.doc_id: r for r in token_alignment.score_links(aligned, len(first.bytes), len(second.bytes), at_once).collect()}
        for i, (links, groups) in enumerate(plain):
            assert (got[i].groups, got[i].n_links) == (groups, len(links))
            assert got[i].count_sum == sum(n_docs[link] for link in links)
            assert got[i].n_best == sum(n_docs[link] == best[link[0]] for link in links)
    assert plain[5] == plain[6] == ([], "")


def test_white_space_at_the_edges_of_texts_is_not_read_together():
    folder = os.environ["TOKENIZER_DIR"]
    first = token_alignment.ByteLevelTokens(os.path.join(folder, "byte_bpe_50k.json"))
    second = token_alignment.PieceTokens(os.path.join(folder, "piece_bpe_32k.model"))
    texts = ["123 ", "cat", "line\n", "  two", " ", "\u3000wide", "ends  ", "dog"]
    groups, counts, *_ = token_alignment.Aligner(first, second).align(texts)
    plain = [plain_alignment(first, second, text) for text in texts]
    assert groups == [text for _, text in plain]
    assert counts[:, 3].tolist() == [len(links) for links, _ in plain]
