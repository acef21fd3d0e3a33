"""Line up the tokens of two tokenizers over the same texts.

Tokenizer A is a byte-level BPE file of the tokenizers library, B a sentencepiece model. Both
report where in the text a token ends, and the text is cut where both end together. A token that
holds part of a character reports the whole character, so words with such characters are cut by the
bytes that their tokens stand for.

Neither tokenizer joins a word with the blank after it. Texts are therefore cut before single
blanks, and each worker aligns a distinct word once. How often two ids end together is counted over
the whole corpus: texts travel in chunks, and a chunk asks once for each pair of ids in it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.language_model import pack, unpack
from flowlab.llm.words import text_slices
from flowlab.llm.workspace import Workspace
from flowlab.sources.tables import read_table

CHUNK_BYTES = 4_000_000
MOST_CHARACTERS = 30_000_000  # of the words that a worker remembers
BLANK = "▁"  # stands for a space in sentencepiece vocabularies
UNEVEN = re.compile(r"^ | (?=\s|$)")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for their own code; the other bytes, in order, for 256 and up.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def words_of(text: str) -> list[str]:
    """Cut ``text`` at single blanks before a visible character; the cuts' own blanks are left out."""
    parts = text.split(" ")
    if not UNEVEN.search(text):
        return parts
    words = parts[:1]
    for before, part in zip(parts, parts[1:]):
        if before and part and not part[0].isspace():
            words.append(part)
        else:
            words[-1] += " " + part
    return words


class Aligner:
    """Token groups of a blank and a text, remembered per distinct word."""

    def __init__(self, path_a: str, path_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(letters[c] for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        self.by_word = not any(BLANK in p.lstrip(BLANK) for p in pieces)
        self.lengths = [np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b)]
        self.whole = [np.array([_is_text(t) for t in table]) for table in (self.bytes_a, self.bytes_b)]
        self.ids = max(len(self.bytes_a), len(self.bytes_b))
        self.names = [f"{i}{end}" for end in ",|;" for i in range(self.ids)]
        self.widths = np.array([len(n) for n in self.names])
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.pair_number: dict[int, int] = {}
        self.characters = 0
        self.groups: list[str | None] = []  # None: the tokens do not spell the word
        # Flat arrays, since Python's garbage collector would walk through a list per word.
        self.sizes = array("i")  # tokens of A and of B
        self.links = array("i")  # numbers of the pairs that end together, word by word
        self.n_links = array("i")

    def numbers(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's words, in order. New words are aligned first."""
        words = [(words_of(t) if self.by_word else [t]) if t else [] for t in texts]
        new, plain = set().union(*words) - self.number.keys(), []
        for word in new:
            if word[:1].isspace() or word[-1:] in ("", " ") or BLANK in word or not self.by_word:
                self._learn([word])
            else:
                plain.append(word)
        for start in range(0, len(plain), 10_000):
            self._learn(plain[start : start + 10_000])
        return [np.array(list(map(self.number.__getitem__, w)), np.int32) for w in words]

    def _learn(self, words: list[str]) -> None:
        """Align words that may stand in one text, a blank before each."""
        text = " ".join(words)
        raw, a, b = (" " + text).encode(), self.a.encode(" " + text, add_special_tokens=False), self.b.encode(text, return_type="proto").pieces
        ids = [a.ids, [p.id for p in b]]
        if any(b"".join(map(table.__getitem__, i)) != raw for table, i in zip((self.bytes_a, self.bytes_b), ids)):
            if len(words) == 1:
                self._remember(words, [None], np.zeros((1, 2), int), np.zeros(0, int), np.zeros(1, int))
            else:
                for word in words:
                    self._learn([word])
            return
        characters = np.cumsum([0, *(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)])  # characters begun before each byte
        ids = [np.array(i, np.int64) for i in ids]
        places = np.searchsorted(characters, [end for _, end in a.offsets], "right") - 1
        ends = [self._refined(0, ids[0], places), self._refined(1, ids[1], np.array([p.end + 1 for p in b]))]  # B adds the first blank itself
        shared = np.intersect1d(*ends, assume_unique=True)
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        last = [np.searchsorted(e, shared) for e in ends]
        sizes = np.stack([np.diff(np.searchsorted(e, word_ends, "right"), prepend=0) for e in ends], 1)
        pairs, of_link = np.unique(ids[0][last[0]] << 32 | ids[1][last[1]], return_inverse=True)
        numbers = np.array([self.pair_number.setdefault(p, len(self.pair_number)) for p in pairs.tolist()])
        # All groups as one text: A's ids, then B's, each id with the mark that follows it.
        marks = [np.zeros(len(i), np.int64) for i in ids]
        for side in (0, 1):
            marks[side][last[side]] = side + 1
        side_of = np.repeat([0, 1], list(map(len, ids)))
        by = np.lexsort((side_of, np.concatenate([np.searchsorted(shared, e) for e in ends])))
        codes = np.concatenate([i + m * self.ids for i, m in zip(ids, marks)])[by]
        joined = "".join(map(self.names.__getitem__, codes.tolist()))
        cuts = np.r_[0, np.cumsum(self.widths[codes])[np.cumsum(sizes.sum(1)) - 1]].tolist()
        groups = [joined[x : y - 1] for x, y in zip(cuts, cuts[1:])]
        self._remember(words, groups, sizes, numbers[of_link], np.diff(np.searchsorted(shared, word_ends, "right"), prepend=0))

    def _refined(self, side: int, ids: np.ndarray, reported: np.ndarray) -> np.ndarray:
        """Reported ends; a token that holds part of a character ends where its bytes do."""
        return np.where(self.whole[side][ids], reported, np.cumsum(self.lengths[side][ids]))

    def _remember(self, words: list[str], groups: list, sizes: np.ndarray, links: np.ndarray, n_links: np.ndarray) -> None:
        self.number.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.characters += sum(map(len, words)) + 50 * len(words)
        self.groups += groups
        for own, values in ((self.sizes, sizes), (self.links, links), (self.n_links, n_links)):
            own.frombytes(values.astype(np.int32).tobytes())


def _is_text(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return False
    return True


@lru_cache(1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


_CHUNK = ("chunk long, doc_ids array<long>, words binary, lengths binary, groups binary, sizes binary, "
          "links binary, n_links binary, pairs array<long>, counts array<long>")


def _chunks(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Texts packed by distinct words, with each distinct pair of ids and its number of links."""

    def row(chunk: int, aligner: Aligner, doc_ids: list, texts: list[np.ndarray]) -> dict:
        lengths = np.array([len(t) for t in texts])
        words, inverse = np.unique(np.concatenate(texts), return_inverse=True)
        times = np.bincount(inverse, minlength=len(words))
        sizes, ends = np.array(aligner.sizes).reshape(-1, 2)[words], np.r_[0, np.cumsum(np.array(aligner.n_links))]
        n_links = ends[words + 1] - ends[words]
        place = np.repeat(ends[words] - np.cumsum(n_links) + n_links, n_links) + np.arange(n_links.sum())
        used, pair = np.unique(np.array(aligner.links, np.int64)[place], return_inverse=True)
        words = words.tolist()
        keys = np.fromiter(aligner.pair_number, np.int64, len(aligner.pair_number))[used]
        counts = np.bincount(pair, np.repeat(times, n_links), len(used)).astype(np.int64)
        return {"chunk": chunk, "doc_ids": doc_ids, "words": pack(inverse), "lengths": pack(lengths),
                "groups": pa.compress("\n".join(aligner.groups[w] for w in words).encode(), "zstd", asbytes=True),
                "sizes": pack(sizes.ravel()),
                "links": pack(pair), "n_links": pack(n_links), "pairs": keys.tolist(), "counts": counts.tolist(),
                "bytes": sum(len(aligner.groups[w]) + 1 for w in words)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk = _aligner(path_a, path_b), TaskContext.get().partitionId() << 32
        doc_ids, texts, held = [], [], 0
        for b in batches:
            for start, to in text_slices(b.column("text"), CHUNK_BYTES // 4):
                own = b.column("text").slice(start, to - start).to_pylist()
                doc_ids += b.column("doc_id").slice(start, to - start).to_pylist()
                texts += [found[:0] if None in map(aligner.groups.__getitem__, found.tolist()) else found for found in aligner.numbers(own)]
                held += sum(len(t or "") + 20 for t in own)
                if held >= CHUNK_BYTES:
                    yield _batch(row(chunk, aligner, doc_ids, texts))
                    chunk, doc_ids, texts, held = chunk + 1, [], [], 0
                    if aligner.characters > MOST_CHARACTERS:
                        aligner.clear()
        if doc_ids:
            yield _batch(row(chunk, aligner, doc_ids, texts))

    return docs.select("doc_id", "text").mapInArrow(run, _CHUNK + ", bytes long")


def _batch(row: dict) -> pa.RecordBatch:
    types = {"chunk": pa.int64(), "bytes": pa.int64(), **dict.fromkeys(("doc_ids", "pairs", "counts"), pa.list_(pa.int64()))}
    return pa.RecordBatch.from_arrays([pa.array([v], types.get(k, pa.binary())) for k, v in row.items()], names=list(row))


def _finish(chunks: pa.Table, answers: pa.Table) -> pa.Table:
    """One row per text of a chunk, from the corpus-wide counts of the chunk's pairs."""
    row = chunks.to_pylist()[0]
    words, lengths, sizes, links, n_links = (unpack(row[c]).astype(np.int64) for c in ("words", "lengths", "sizes", "links", "n_links"))
    groups = pa.decompress(row["groups"], row["bytes"] - 1, "zstd", asbytes=True).decode().split("\n") if row["bytes"] else []
    count, best = np.zeros(answers.num_rows, np.int64), np.zeros(answers.num_rows, np.int64)
    count[answers.column("pair_at").to_numpy()] = answers.column("count").to_numpy()
    best[answers.column("pair_at").to_numpy()] = answers.column("best").to_numpy()
    of_word = np.repeat(np.arange(len(n_links)), n_links)

    def per_text(values: np.ndarray) -> np.ndarray:
        ends = np.cumsum(lengths)
        total = np.r_[0, np.cumsum(values[words])]
        return total[ends] - total[ends - lengths]

    def per_word(values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(n_links), np.int64)
        np.add.at(out, of_word, values[links])
        return out

    ends, words_list = np.cumsum(lengths).tolist(), words.tolist()
    joined = [";".join(map(groups.__getitem__, words_list[e - n : e])) for e, n in zip(ends, lengths.tolist())]
    return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_a": per_text(sizes[::2]), "n_b": per_text(sizes[1::2]),
                     "n_links": per_text(n_links), "n_best": per_text(per_word(best)), "count_sum": per_text(per_word(count)),
                     "groups": pa.array(joined, pa.string())})


def align_tokens(docs: DataFrame, path_a: str, path_b: str, workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Align both tokenizers on every text of ``docs`` (doc_id, text).

    Returns two tables:

    - texts: doc_id, n_a and n_b (tokens), n_links (places where tokens of both end together),
      n_best (links whose pair is the most frequent one of its B id, ties included), count_sum (the
      corpus-wide counts of the links' pairs) and ``groups``, such as ``5,7|9;4|3,8``: between two
      links, A's ids, then B's;
    - pairs: a_id, b_id, count (links corpus-wide) and best (whether no other A id has more links
      with that B id).

    Texts are read with a blank in front. Null and empty texts, and those that a tokenizer changes,
    have no tokens: zeros and empty groups. Repeated rows are aligned and counted each.
    """
    chunks = workspace.save(_chunks(docs, path_a, path_b), "chunks")
    sent = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "counts")).alias("pair_at", "sent"))
    sent = sent.select("chunk", "pair_at", F.col("sent.pairs").alias("pair"), F.col("sent.counts").alias("n"))
    totals = workspace.save(sent.groupBy("pair").agg(F.sum("n").alias("count")), "totals")
    b_id = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    most = totals.groupBy(b_id.alias("b_id")).agg(F.max("count").alias("most"))
    pairs = workspace.save(totals.withColumn("b_id", b_id).join(most, "b_id").select(
        "pair", F.shiftright("pair", 32).alias("a_id"), "b_id", "count", (F.col("count") == F.col("most")).alias("best")), "pairs")
    answers = sent.join(pairs, "pair").select(F.col("chunk").alias("asked_by"), "pair_at", "count", F.col("best").cast("long").alias("best"))
    schema = "doc_id long, n_a long, n_b long, n_links long, n_best long, count_sum long, groups string"
    texts = chunks.groupBy("chunk").cogroup(answers.groupBy("asked_by")).applyInArrow(_finish, schema)
    return texts, pairs.drop("pair")


def align_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Align byte_bpe_50k.json with piece_bpe_32k.model on all documents, with a checksum of each one's groups.

    ``tokenizers`` is the folder of both files; it defaults to the one that TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    texts, _ = align_tokens(read_table(spark, tables_dir, "documents"), *paths, Workspace(spark, "alignment"))
    return texts.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
