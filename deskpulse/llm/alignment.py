"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes.  Where tokens of both end at one place, a group
ends; within a group every token of the one is linked with every token of the other.
How many documents link two tokens tells how well they correspond.

For some documents at a time, matrices say which bytes each token has.  The product
of one with the other's transpose says which tokens overlap.  A group ends where the
next token overlaps nothing that the one before does.  Matrices of token ids by
groups, multiplied the same way, give each document's links, equal ones counted.

A task numbers the distinct links of its block of documents.  Documents keep these
numbers; the links themselves are counted over the corpus, and their counts come back
to the block.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deskpulse.llm.pre_tokens import PreTokens
from deskpulse.llm.sparse import Csr, starts, stretches
from deskpulse.llm.tables import read_table, stored
from deskpulse.llm.token_counts import Numbers, pack, unpack

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"

# Text whose links are numbered together, and text whose tokens and matrices are held at a time.
BLOCK_CHARS = 8_000_000
CHARS_AT_ONCE = 1_000_000
# Distinct pre-tokens whose pieces a worker keeps before it starts afresh.
KNOWN_WORDS = 300_000

DOCUMENTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
LINKED = f"block long, {DOCUMENTS}, links binary, number int, a int, b int, holders int"
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
           "count_sum long, groups_sha256 string")


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def letters_of_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte, and the byte.

    Printable characters stand for themselves, the other bytes for those from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(c): byte for c, byte in [*zip(printable, printable), *enumerate(others, 256)]}


class ByteLevel:
    """A byte-level tokenizer; a pre-token is encoded when it is first met."""

    def __init__(self, description: str) -> None:
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = True
        self.pre_tokens = PreTokens(self.tokenizer, plain=True)
        letters = letters_of_bytes()
        self.bytes = [b""] * self.tokenizer.get_vocab_size()
        for token, number in self.tokenizer.get_vocab().items():
            self.bytes[number] = (bytes(map(letters.__getitem__, token))
                                  if letters.keys() >= set(token) else token.encode())

        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbers()
        self.lengths = self.ids = np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.numbers) > KNOWN_WORDS:
            self._forget()
        words = [np.array(list(map(self.numbers.__getitem__, self.pre_tokens.of(text))), np.int64)
                 for text in texts]
        new = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(
            list(islice(self.numbers, len(self.lengths), None)), add_special_tokens=False)]
        self.lengths = np.concatenate([self.lengths, np.array(list(map(len, new)), np.int64)])
        self.ids = np.concatenate([self.ids, np.array(list(chain.from_iterable(new)), np.int64)])
        first = starts(self.lengths)
        return [self.ids[stretches(first[word], self.lengths[word])] for word in words]


class Pieces:
    """A sentence-piece tokenizer, which puts a space before each text itself."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(number)
                      else piece.replace("▁", " ").encode()
                      for number in range(self.model.vocab_size())
                      for piece in [self.model.id_to_piece(number)]]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


class Aligner:
    """Aligns documents token by token."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.a, self.b = ByteLevel(byte_level), Pieces(pieces)
        self.lengths = [np.array([len(x) for x in side.bytes]) for side in (self.a, self.b)]
        # How a token is written inside a group and as its last.
        self.written = [f"{number}{end}" for side, ends in ((self.a, ",|"), (self.b, ",;"))
                        for number in range(len(side.bytes)) for end in ends]

    def tokens(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both token sequences of every text; none where one of them does not give its bytes."""
        spaced = [f" {text}" if text else "" for text in texts]
        none = np.empty(0, np.int64)
        found = []
        for text, a, b in zip(spaced, self.a.encode(spaced), self.b.encode(
                [text or "" for text in texts]), strict=True):
            whole = text.encode()
            # A byte-level tokenizer keeps every byte; its length shows that it did.
            same = (self.lengths[0][a].sum() == len(whole)
                    and b"".join(map(self.b.bytes.__getitem__, b.tolist())) == whole)
            found.append((a, b) if same and text else (none, none))
        return found

    def align(self, tokens: list[tuple[np.ndarray, np.ndarray]]):
        """Of some documents: groups and links of each, digests, and (document, a, b, times) links."""
        ids = [np.concatenate(side) for side in zip(*tokens)]
        owners = [np.repeat(np.arange(len(tokens)), [len(x) for x in side]) for side in zip(*tokens)]
        has_bytes = []
        for side in (0, 1):
            lengths = self.lengths[side][ids[side]]
            size = int(lengths.sum())
            has_bytes.append(Csr(starts(lengths), np.arange(size), np.ones(size, np.int64), size))
        overlap = has_bytes[0] @ has_bytes[1].transposed()

        # Tokens follow each other, so the next group begins where nothing overlapped is shared.
        first, last = overlap.columns[overlap.rows[:-1]], overlap.columns[overlap.rows[1:] - 1]
        begins = np.ones(len(ids[0]), np.int64)
        begins[1:] = first[1:] != last[:-1]
        group_a = np.cumsum(begins) - 1
        group_b = np.empty(len(ids[1]), np.int64)
        group_b[overlap.columns] = group_a[overlap.row_of_entries()]
        groups = [group_a, group_b]
        n_groups = np.bincount(owners[0], begins, len(tokens)).astype(np.int64)

        # Equal tokens of a document are one row, with how often each group has them.
        rows, in_groups = [], []
        for side in (0, 1):
            width = len(self.lengths[side])
            keys, row = np.unique(owners[side] * width + ids[side], return_inverse=True)
            rows.append((keys // width, keys % width))
            in_groups.append(Csr.of(row, groups[side], np.ones(len(row), np.int64), len(keys),
                                    int(begins.sum())))
        links = in_groups[0] @ in_groups[1].transposed()
        row = links.row_of_entries()
        return (n_groups, self._digests(ids, owners, groups, len(tokens)),
                (rows[0][0][row], rows[0][1][row], rows[1][1][links.columns], links.values))

    def _digests(self, ids, owners, groups, documents: int) -> list[str]:
        """The digest of every document's groups, written as a1,a2|b1;a3|b2,b3."""
        codes = []
        for side, offset in ((0, 0), (1, 2 * len(self.lengths[0]))):
            ends = np.diff(groups[side], append=-1) != 0
            codes.append(offset + 2 * ids[side] + ends)
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        bounds = starts(sum(np.bincount(owner, minlength=documents) for owner in owners))
        codes = np.concatenate(codes)[order].tolist()
        texts = ("".join(map(self.written.__getitem__, codes[a:b]))[:-1]
                 for a, b in zip(bounds, bounds[1:]))
        return [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in texts]


def _slices(texts: list[str | None], most: int) -> Iterator[slice]:
    """Neighbouring texts of up to `most` characters together; a longer text is alone."""
    first, held = 0, 0
    for place, text in enumerate(texts):
        if place > first and held + len(text or "") > most:
            yield slice(first, place)
            first, held = place, 0
        held += len(text or "")
    if texts:
        yield slice(first, len(texts))


def _link(byte_level: str, pieces: bytes):
    """Per block: its documents with the numbers of their links, and the distinct links."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = Aligner(byte_level, pieces)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in _slices(texts, BLOCK_CHARS):
                yield from _link_block(aligner, block, texts[part],
                                       batch["doc_id"].slice(part.start, part.stop - part.start))
                block += 1
    return link


def _link_block(aligner: Aligner, block: int, texts: list[str | None], doc_ids: pa.Array
                ) -> Iterator[pa.RecordBatch]:
    width = len(aligner.lengths[1])
    squeeze = zstandard.ZstdCompressor(1).compress
    n_a, n_b, n_groups, digests, owners, keys, times = [], [], [], [], [], [], []
    for part in _slices(texts, CHARS_AT_ONCE):
        tokens = aligner.tokens(texts[part])
        groups, written, (owner, a, b, n) = aligner.align(tokens)
        n_a += [len(a) for a, _ in tokens]
        n_b += [len(b) for _, b in tokens]
        n_groups.append(groups)
        digests += written
        owners.append(owner + part.start)
        keys.append(a * width + b)
        times.append(n)
    owner, times = np.concatenate(owners), np.concatenate(times)
    links, number, holders = np.unique(np.concatenate(keys), return_inverse=True,
                                       return_counts=True)
    # Common links get small numbers, which pack well.
    rank = np.argsort(-holders, kind="stable")
    place = np.empty(len(rank), np.int64)
    place[rank] = np.arange(len(rank))
    number = place[number]
    order = np.lexsort([number, owner])
    number, times, owner = number[order], times[order], owner[order]
    bounds = starts(np.bincount(owner, minlength=len(texts)))
    yield _rows(len(texts), block=np.full(len(texts), block), doc_id=doc_ids, n_a=n_a, n_b=n_b,
                n_groups=np.concatenate(n_groups), groups_sha256=digests,
                n_links=np.bincount(owner, times, len(texts)).astype(np.int64),
                links=[squeeze(pack(number[a:b], times[a:b])) for a, b in zip(bounds, bounds[1:])])
    yield _rows(len(links), block=np.full(len(links), block), number=np.arange(len(links)),
                a=links[rank] // width, b=links[rank] % width, holders=holders[rank])


_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def _rows(count: int, **columns) -> pa.RecordBatch:
    """Rows of the LINKED table; columns that are not given are null."""
    kinds = [column.split() for column in LINKED.split(", ")]
    return pa.record_batch(
        [pa.nulls(count, _ARROW[kind]) if name not in columns
         else pa.array(columns[name]).cast(_ARROW[kind]) for name, kind in kinds],
        names=[name for name, _ in kinds])


def _sum_up(block: pa.Table) -> pa.Table:
    """Join the links' counts to the documents of their block."""
    docs = block.filter(block["n_links"].is_valid())
    answers = block.filter(block["number"].is_valid())
    numbers = answers["number"].to_numpy()
    total, best = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
    total[numbers] = answers["total"].to_numpy()
    best[numbers] = answers["best"].to_numpy()
    n_best, count_sum = [], []
    for packed in docs["links"].to_pylist():
        number, times = unpack(zstandard.decompress(packed))
        n_best.append(int(best[number] @ times))
        count_sum.append(int(total[number] @ times))
    columns = {name: docs[name] for name in _names(DOCUMENTS)} | {
        "n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64())}
    return pa.table({name: columns[name] for name in _names(ALIGNED)})


def align_tokenizers(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) match those of a sentence-piece one (B).

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links that as many
    documents hold as any link of their A token), count_sum (of the documents that
    hold each link) and groups_sha256 (of the token ids by group).  One row comes back
    per row of `docs`; repeated rows are separate documents.  Texts that are null, empty
    or changed by a tokenizer have no tokens, zeros and an empty digest.
    """
    byte_level = Tokenizer.from_file(byte_level_file).to_str()
    pieces = SentencePieceProcessor(model_file=pieces_file).serialized_model_proto()
    linked = stored(docs.select(F.col("doc_id").cast("long"), "text")
                    .mapInArrow(_link(byte_level, pieces), LINKED), "token-links")
    links = linked.where(F.col("number").isNotNull())
    totals = links.groupBy("a", "b").agg(F.sum("holders").alias("total"))
    # At most one row per entry of the vocabulary.
    highest = F.broadcast(totals.groupBy("a").agg(F.max("total").alias("highest")))
    answers = (links.select("block", "number", "a", "b").join(totals, ["a", "b"]).join(highest, "a")
               .select("block", "number", "total",
                       (F.col("total") == F.col("highest")).cast("int").alias("best")))
    kept = linked.where(F.col("n_links").isNotNull()).select("block", *_names(DOCUMENTS), "links")
    return (kept.unionByName(answers, allowMissingColumns=True)
            .groupBy("block").applyInArrow(_sum_up, ALIGNED))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The token alignment of every document; `tokenizers` is their folder, or TOKENIZER_DIR."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, folder, "documents"),
                            os.path.join(tokenizers, BYTE_LEVEL_FILE),
                            os.path.join(tokenizers, PIECES_FILE))
