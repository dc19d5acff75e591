"""Align the tokens of two tokenizers on the same texts, and count which tokens correspond.

Both tokenizers read a text with a blank before it. Where one ends a token at
the same byte as the other, both are cut; tokens between two such cuts form a
group, and tokens whose bytes overlap are linked. Links are counted by the
documents they occur in, over the whole corpus.

Texts are read in words: a word begins at a single blank between two other
signs, where neither tokenizer joins anything. So each task encodes a word it
meets again only once. The tokenizers' own spans place most tokens; those that
hold a part of a character, whose spans are rough, are placed by the bytes that
they decode to.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillsight.llm.common import map_texts, read_documents
from tillsight.llm.token_counts import load_tokenizer
from tillsight.session import ship_package, write_table

#: Words a task remembers; it starts anew beyond.
WORDS_KEPT = 500_000
#: Links whose counts are sent to tasks at a time (12 bytes each).
LINKS_AT_ONCE = 4_000_000

#: Words that are encoded as one text.
AT_ONCE = 1024

_WORD_START = re.compile(r"(?<=\S) (?=\S)")


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteLevelTokens:
    """Tokens of a byte-level ``.json`` tokenizer."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.tokenizer.encode_special_tokens = True
        letters = byte_alphabet()
        vocabulary = sorted(self.tokenizer.get_vocab().items(), key=lambda item: item[1])
        self.bytes = [bytes(letters[letter] for letter in token) if set(token) <= letters.keys() else token.encode() for token, _ in vocabulary]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the byte span the library gives for each."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        raw = np.frombuffer(text.encode(), np.uint8)
        place = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
        spans = place[np.fromiter(chain.from_iterable(encoding.offsets), np.int64).reshape(-1, 2)]
        return np.array(encoding.ids, np.int64), spans[:, 0], spans[:, 1]


class PieceTokens:
    """Tokens of a sentence-piece ``.model`` with byte fallback, which puts a blank before each text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(map(self.model.id_to_piece, range(len(self.model))))]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pieces = self.model.encode(text[1:], return_type="proto").pieces
        spans = np.fromiter((value for piece in pieces for value in (piece.id, piece.begin, piece.end)), np.int64).reshape(-1, 3)
        # The added blank is in no span: the first token begins with it.
        return spans[:, 0], np.where(np.arange(len(spans)) > 0, spans[:, 1] + 1, 0), spans[:, 2] + 1


def token_ends(sizes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where each token ends: as its span says if its bytes fill the span, else counted on from the last that does."""
    counted = np.cumsum(sizes)
    known = np.maximum.accumulate(np.where(ends - begins == sizes, np.arange(len(sizes)), -1))
    return np.where(known >= 0, counted + (ends - counted)[known], counted)


@dataclass
class Known:
    """Words that are aligned already: their groups as text, their numbers of tokens, groups and links, and their links end to end."""

    places: dict[str, int] = field(default_factory=dict)
    groups: list[str] = field(default_factory=list)
    #: Tokens of each side, groups, links, and whether a tokenizer alters the word.
    counts: np.ndarray = field(default_factory=lambda: np.zeros((0, 5), np.int32))
    links: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    links_upto: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))


class Aligner:
    """Aligns texts; remembers the words of earlier ones."""

    def __init__(self, first, second):
        self.sides = first, second
        self.sizes = [np.array([len(token) for token in side.bytes], np.int64) for side in self.sides]
        self.names = [f"{i}{mark}" for i in range(max(map(len, self.sizes))) for mark in ",|;"]
        self.known = Known()

    def read(self, words: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """Align words, as many at once as possible: each begins with a blank, so they can be read as one text.

        Yields the groups, counts and links of some of the words, in order.
        """
        text = "".join(words)
        raw = text.encode()
        encoded = [side.encode(text) for side in self.sides]
        if any(b"".join([side.bytes[i] for i in ids.tolist()]) != raw for side, (ids, _, _) in zip(self.sides, encoded)):
            if len(words) > 1:
                yield from self.read(words[: len(words) // 2])
                yield from self.read(words[len(words) // 2 :])
            else:  # No common bytes, so nothing to align.
                yield [""], np.array([[0, 0, 0, 0, 1]]), np.zeros(0, np.int64)
            return
        (a, a_ends), (b, b_ends) = [(ids, token_ends(sizes[ids], *spans)) for sizes, (ids, *spans) in zip(self.sizes, encoded)]
        # Every stretch between neighbouring token ends lies in one token of each side: that is a link.
        merged = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        both = np.append(merged[1:] == merged[:-1], False)
        cuts, stretches = merged[both], merged[~both]
        # Tokens of both sides in the order of their groups, the first side's before the second's.
        part = np.concatenate([np.searchsorted(cuts, a_ends) * 2, np.searchsorted(cuts, b_ends) * 2 + 1])
        order = np.argsort(part, kind="stable")
        part = part[order]
        mark = np.where(np.append(part[1:] > part[:-1], True), 1 + part % 2, 0)
        names = [self.names[i] for i in (np.concatenate([a, b])[order] * 3 + mark).tolist()]
        links = a[np.searchsorted(a_ends, stretches)] * len(self.sizes[1]) + b[np.searchsorted(b_ends, stretches)]

        ends = np.cumsum([len(word) if word.isascii() else len(word.encode()) for word in words])
        upto = np.array([np.searchsorted(places, ends, "right") for places in (a_ends, b_ends, cuts, stretches)])
        named = [0, *(upto[0] + upto[1]).tolist()]
        counts = np.diff(upto.T, axis=0, prepend=0)
        yield ["".join(names[i:j]) for i, j in zip(named, named[1:])], np.column_stack([counts, np.zeros(len(words), np.int64)]), links

    def learn(self, words: list[str]) -> None:
        if len(self.known.places) > WORDS_KEPT:
            self.known = Known()
        known = self.known
        new = [word for word in dict.fromkeys(words) if word not in known.places]
        # White space that ends one text and begins another must not meet: tokenizers join it.
        apart = [i for i in range(1, len(new)) if i % AT_ONCE == 0 or new[i - 1][-1].isspace() or new[i][1].isspace()]
        parts = [part for start, end in zip([0, *apart], [*apart, len(new)]) for part in self.read(new[start:end])] if new else []
        known.places.update(zip(new, range(len(known.groups), len(known.groups) + len(new))))
        known.groups.extend(text for groups, _, _ in parts for text in groups)
        known.counts = np.concatenate([known.counts, *[counts for _, counts, _ in parts]], dtype=np.int32)
        known.links = np.concatenate([known.links, *[links for _, _, links in parts]])
        known.links_upto = np.concatenate([[0], np.cumsum(known.counts[:, 3], dtype=np.int64)])

    def align(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text its groups and its numbers of tokens, groups and links; then, of all texts, each text's number of
        different links, these links, and how often each occurs."""
        words, ends = [], [0]
        for text in texts:
            if text:
                first, *others = _WORD_START.split(" " + text)
                words.append(first)
                words.extend([" " + word for word in others])
            ends.append(len(words))
        self.learn(words)
        known = self.known
        places = [known.places[word] for word in words]

        # Each text's different words, and how often it has them.
        n = len(texts)
        pairs, times = np.unique(np.repeat(np.arange(n), np.diff(ends)) * len(known.groups) + np.array(places, np.int64), return_counts=True)
        text_of, word = np.divmod(pairs, max(len(known.groups), 1))
        counts = np.column_stack([np.bincount(text_of, known.counts[word, i] * times, n) for i in range(5)]).astype(np.int64)
        altered = counts[:, 4] > 0
        counts[altered] = 0
        groups = ["" if bad else "".join([known.groups[place] for place in places[i:j]])[:-1] for bad, i, j in zip(altered, ends, ends[1:])]

        kept = ~altered[text_of]
        text_of, word, times = text_of[kept], word[kept], times[kept]
        sizes = known.counts[word, 3].astype(np.int64)
        spot = np.repeat(known.links_upto[word] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        space = len(self.sizes[0]) * len(self.sizes[1])
        found = np.repeat(text_of, sizes) * space + known.links[spot]
        order = np.argsort(found)
        found = found[order]
        begins = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
        often = np.add.reduceat(np.repeat(times, sizes)[order], begins) if len(found) else np.zeros(0, np.int64)
        return groups, counts[:, :4], np.bincount(found[begins] // space, minlength=n), found[begins] % space, often


_aligners: dict[tuple[str, str], Aligner] = {}


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, links`` for each row of ``doc_id, text``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: token ids of the first and second
    tokenizer per group. ``links`` holds each different pair of linked tokens as
    ``link``, the first id times the second vocabulary's size plus the second
    id, with ``n``, how often it occurs in the text.

    Texts that are null or empty, and those that a tokenizer alters (its tokens'
    bytes are not the text's), have no tokens. Special strings are plain text.
    Repeated rows each give a row.
    """
    def compute(texts: list[str | None]) -> list:
        key = byte_level_path, piece_path
        if key not in _aligners:
            _aligners[key] = Aligner(ByteLevelTokens(byte_level_path), PieceTokens(piece_path))
        groups, counts, n_different, links, often = _aligners[key].align(texts)
        pairs = pa.StructArray.from_arrays([links, often], ["link", "n"])
        return [*counts.T, groups, pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(n_different)]).astype(np.int32), pairs)]

    return map_texts(docs, "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<link:long,n:long>>", compute, at_once=256)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, n_docs``: in how many documents each pair of tokens is linked."""
    return aligned.select(F.explode("links.link").alias("link")).groupBy("link").agg(F.count("*").alias("n_docs"))


def _add_scores(aligned: DataFrame, counts: DataFrame, best: np.ndarray, first: int, end: int, vocabulary: int) -> DataFrame:
    """Add what links of the first ids from ``first`` to below ``end`` contribute to ``n_best`` and ``count_sum``.

    ``counts`` has those that occur in several documents, in order; all others occur in one.
    """
    table = counts.filter(F.col("link").between(first * vocabulary, end * vocabulary - 1)).toArrow()
    order = np.argsort(table["link"].to_numpy())
    shared = aligned.sparkSession.sparkContext.broadcast(
        (np.append(table["link"].to_numpy()[order], np.iinfo(np.int64).max), np.append(table["n_docs"].to_numpy()[order], 0).astype(np.int32), best))
    schema = aligned.schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, n_docs, highest = shared.value
        for batch in batches:
            lists = batch.column("links")
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            link, n = [part.to_numpy() for part in lists.flatten().flatten()]
            place = np.searchsorted(repeated, link)
            count = np.where(repeated[place] == link, n_docs[place], 1)
            here = n * ((link >= first * vocabulary) & (link < end * vocabulary))
            added = {"n_best": here * (count == highest[link // vocabulary]), "count_sum": here * count}
            sums = {name: np.concatenate([[0], np.cumsum(values)]) for name, values in added.items()}
            made = {name: pa.array(batch.column(name).to_numpy() + total[ends[1:]] - total[ends[:-1]]) for name, total in sums.items()}
            yield pa.RecordBatch.from_arrays([made.get(part.name, batch.column(part.name)) for part in arrow], schema=arrow)

    return aligned.mapInArrow(run, schema)


def score_links(aligned: DataFrame, first_size: int, second_size: int, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to a written table of aligned texts; the sizes are those of the vocabularies.

    A pair's count is how many rows hold it linked. ``count_sum`` adds the
    counts of all links of a text; ``n_best`` says how many of these links are
    the most frequent of their first token, ties included.

    Counts go to tasks for a range of first ids at a time, so that what is sent
    is bounded however many different pairs the corpus has.
    """
    ship_package(aligned.sparkSession)
    counts = write_table(link_counts(aligned), "link-counts")
    of_first = counts.groupBy(F.floor(F.col("link") / second_size).alias("id")).agg(F.max("n_docs").alias("best"), F.count_if(F.col("n_docs") > 1).alias("n")).toArrow()
    best, repeated = np.zeros(first_size, np.int64), np.zeros(first_size, np.int64)
    best[of_first["id"].to_numpy()] = of_first["best"].to_numpy()
    repeated[of_first["id"].to_numpy()] = of_first["n"].to_numpy()
    part = np.cumsum(repeated) // at_once
    limits = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), first_size]
    scored = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for first, end in zip(limits, limits[1:]):
        if first > 0:
            scored = write_table(scored, "scored-links")
        scored = _add_scores(scored, counts.filter("n_docs > 1"), best, first, end, second_size)
    return scored


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece tokenizer correspond in each document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(read_documents(spark, tables_dir), *paths).withColumn("groups_sha256", digest).drop("groups")
    scored = score_links(write_table(aligned, "aligned-tokens"), len(ByteLevelTokens(paths[0]).bytes), len(PieceTokens(paths[1]).bytes))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
