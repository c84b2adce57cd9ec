"""Encode and decode whole corpora with a byte-level BPE vocabulary, working once per distinct word.

Text is split into words the way the tokenizer does. Every task numbers the distinct words of the
documents it reads (a block) and keeps each document as a list of those numbers. The blocks' word lists are
brought together by word, so each distinct word of the corpus is encoded once; its ids then travel back to the
blocks and replace the numbers, position by position. Neither texts nor one row per word occurrence are shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.llm.text import rows_of, whole_text

# How byte-level BPE vocabularies of this family cut text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
BLOCK_CHARS = 16_000_000  # a block ends with the document that reaches this many characters
STEP_WORDS = 200_000  # positions turned into ids at a time
CODED_WORDS = 5_000  # words given to the tokenizer at a time; its results are large
SENT_WORDS = 200_000  # encoded words gathered before they are sent back to their blocks


class _Numbers(dict):
    """Numbers words from 0 in order of first use."""

    def __missing__(self, word: str) -> int:
        n = self[word] = len(self)
        return n


def read_vocabulary(path: str) -> str:
    """The tokenizer file's content, checked to be one that encodes word by word."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    spec = json.loads(text)
    split = spec.get("pre_tokenizer") or {}
    if spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    return text


def _special(vocabulary: str) -> list[str]:
    return [t["content"] for t in json.loads(vocabulary).get("added_tokens", [])]


def split_words(text: str, special: Iterable[str] = ()) -> list[str]:
    """The words of a text; their concatenation is the text. Special tokens are words of their own."""
    present = [s for s in special if s in text]
    if not present:
        return WORDS.findall(text)
    marks = regex.compile("(" + "|".join(map(regex.escape, sorted(present, key=len, reverse=True))) + ")")
    return [w for i, part in enumerate(marks.split(text)) for w in ([part] if i % 2 else WORDS.findall(part))]


def _pack(numbers: np.ndarray) -> bytes:
    """Compress word numbers; their low and high halves are stored apart because most high halves are zero."""
    halves = numbers.astype("<u4").view("<u2").reshape(-1, 2)
    return zstandard.compress(np.ascontiguousarray(halves.T).tobytes(), 3)


def _unpack(packed: bytes) -> np.ndarray:
    halves = np.frombuffer(zstandard.decompress(packed), "<u2").reshape(2, -1)
    return np.ascontiguousarray(halves.T).view("<u4").ravel()


def _runs(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes begin, begin + 1, ... of every run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _blocks(batches: Iterable[pa.RecordBatch], special: list[str]) -> Iterator[tuple[int, pa.Array, list[int], np.ndarray, list[str]]]:
    """Blocks of a partition: key, document ids, words per document, word numbers and the distinct words.

    The key is a hash of the block's place and words, so reading the same partition again gives the same key.
    """
    task, done = TaskContext.get().partitionId(), 0
    numbers, ids, counts, parts, chars = _Numbers(), [], [], [], 0

    def block():
        words = list(numbers)
        digest = hashlib.blake2b("\0".join([str(task), str(done), *words]).encode(), digest_size=8).digest()
        return int.from_bytes(digest, "little", signed=True), ids, counts, np.concatenate(parts), words

    for batch in batches:
        for i, text in rows_of(batch):
            words = split_words(text, special)
            parts.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            ids.append(i)
            counts.append(len(words))
            chars += len(text)
            if chars >= BLOCK_CHARS:
                yield block()
                done += 1
                numbers, ids, counts, parts, chars = _Numbers(), [], [], [], 0
    if ids:
        yield block()


def encode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every row: the token ids of the whole text, packed as little-endian unsigned 32-bit numbers.

    Ids equal those of the tokenizer file whose content is ``vocabulary`` (see ``read_vocabulary``), with no special
    tokens added; a special token written out in a text is that token. Null and empty texts give no ids.
    Repeated rows and ids stay separate rows.

    With ``decoded``, the result also has what ``decode`` makes of the ids, joined in the task that has them at hand.

    ``docs`` is read twice and has to give the same partitions both times, as tables in files do. If it
    does not, the job fails instead of mixing up words.
    """
    special, table = _special(vocabulary), pieces(vocabulary) if decoded else []
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("doc_id"), whole_text("text").alias("text"))

    def documents(batches):
        for key, ids, counts, numbers, words in _blocks(batches, special):
            yield pa.RecordBatch.from_pydict(
                {"block": [key], "ids": [ids], "counts": [counts], "numbers": [_pack(numbers)], "words": [len(words)]}
            )

    def word_lists(batches):
        for key, _, _, _, words in _blocks(batches, special):
            order = sorted(range(len(words)), key=words.__getitem__)  # neighbours with equal beginnings compress well
            for i in range(0, len(order), 50_000):
                some = order[i : i + 50_000]
                yield pa.RecordBatch.from_pydict(
                    {"word": [words[j] for j in some], "block": [key] * len(some), "number": pa.array(some, pa.int32())}
                )

    def encode_words(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def sent_back(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            """One row per block: the numbers of its words, how many ids each has, and the ids."""
            table = pa.Table.from_batches(rows).combine_chunks()
            words = table["word"].combine_chunks().dictionary_encode()
            sizes, ids = [], []
            for at in range(0, len(words.dictionary), CODED_WORDS):
                coded = tokenizer.encode_batch(words.dictionary[at : at + CODED_WORDS].to_pylist(), add_special_tokens=False)
                sizes.append(np.array([len(c.ids) for c in coded], np.int64))
                ids.append(np.fromiter((i for c in coded for i in c.ids), np.uint32, sizes[-1].sum()))
            sizes, ids = np.concatenate(sizes), np.concatenate(ids)
            begins, block = np.cumsum(sizes) - sizes, table["block"].to_numpy()
            order = np.argsort(block, kind="stable")
            which, number = words.indices.to_numpy()[order], table["number"].to_numpy()[order]
            keys, at = np.unique(block[order], return_index=True)
            out = []
            for lo, hi in zip(at, [*at[1:], len(order)]):
                w = which[lo:hi]
                out.append((_pack(number[lo:hi]), _pack(sizes[w]), _pack(ids[_runs(begins[w], sizes[w])])))
            return pa.RecordBatch.from_arrays(
                [pa.array(keys), *(pa.array(c, pa.binary()) for c in zip(*out))], ["block", "number", "size", "ids"]
            )

        rows, waiting = [], 0
        for batch in batches:
            rows.append(batch)
            waiting += batch.num_rows
            if waiting >= SENT_WORDS:
                yield sent_back(rows)
                rows, waiting = [], 0
        if waiting:
            yield sent_back(rows)

    def fill_in(left: pa.Table, right: pa.Table) -> pa.Table:
        joined = lambda c: np.concatenate([_unpack(x.as_py()) for x in right[c]] or [np.zeros(0, np.uint32)])
        number, sizes, ids = joined("number"), joined("size").astype(np.int64), joined("ids")
        if left.num_rows != 1 or len(number) != left["words"][0].as_py():
            raise RuntimeError("the documents were partitioned differently on the second read; write them to files first")
        order = np.argsort(number)
        begins, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        numbers, counts = _unpack(left["numbers"][0].as_py()), np.array(left["counts"][0].as_py(), np.int64)
        ends, out, lo = np.cumsum(counts), [], 0
        while lo < len(counts):
            start = ends[lo] - counts[lo]
            hi = max(lo + 1, int(np.searchsorted(ends, start + STEP_WORDS, "right")))
            words = numbers[start : ends[hi - 1]]
            upto = np.concatenate([[0], np.cumsum(sizes[words])])
            flat = ids[_runs(begins[words], sizes[words])].tobytes()
            cuts = 4 * upto[np.concatenate([[start], ends[lo:hi]]) - start]
            out += [flat[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
            lo = hi
        ids_type = left.schema.field("ids").type.value_type
        columns = {"doc_id": pa.array(left["ids"][0].as_py(), ids_type), "ids": pa.array(out, pa.binary())}
        return pa.table(columns | ({"decoded": _joined_pieces(columns["ids"], table)} if decoded else {}))

    filed = texts.mapInArrow(documents, f"block long, ids array<{kind}>, counts array<long>, numbers binary, words long")
    words = texts.mapInArrow(word_lists, "word string, block long, number int")
    by_word = words.repartition("word").sortWithinPartitions("word")
    coded = by_word.mapInArrow(encode_words, "block long, number binary, size binary, ids binary")
    together = filed.groupBy("block").cogroup(coded.groupBy("block"))
    return together.applyInArrow(fill_in, f"doc_id {kind}, ids binary" + ", decoded string" * decoded)


def pieces(vocabulary: str) -> list[bytes]:
    """The bytes that each token id stands for.

    Vocabulary files write bytes as printable characters: printable Latin-1 bytes as themselves, the others, in order,
    as the characters from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    spec = json.loads(vocabulary)
    table = {i: bytes(byte[c] for c in token) for token, i in spec["model"]["vocab"].items() if all(c in byte for c in token)}
    table |= {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
    return [table.get(i, b"") for i in range(max(table) + 1)]


def _joined_pieces(ids: pa.Array, table: list[bytes]) -> pa.Array:
    def text(packed: pa.Scalar) -> str | None:
        if not packed.is_valid:
            return None
        return b"".join(map(table.__getitem__, np.frombuffer(packed.as_py(), "<u4").tolist())).decode("utf-8", "replace")

    return pa.array(map(text, ids), pa.string())


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text that its packed ``ids`` stand for.

    Every id is joined with its piece; the pieces (one row per vocabulary entry) go to all tasks. Special tokens are
    written out. Bytes that are no valid UTF-8, as cut-off id lists can give, become U+FFFD. Null ids give null.
    """
    table = pieces(vocabulary)

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        return _joined_pieces(ids, table)

    return encoded.withColumn("decoded", text("ids"))
