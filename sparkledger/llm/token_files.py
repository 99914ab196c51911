"""Token ids of a corpus in shard files that can be searched without unpacking.

Documents are dealt to partitions by ranges of their id, encoded, and written
in that order. A shard holds whole documents: their ids, their numbers of
tokens, and one wavelet matrix over all their tokens.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkledger.llm.links import new_folder
from sparkledger.llm.wavelet import WaveletMatrix
from sparkledger.llm.words import chunks, span_hashes

#: Tokens after which a shard is closed. Bounds a task's memory.
SHARD_TOKENS = 1_000_000
#: Bytes of text encoded at once.
STEP_BYTES = 500_000
#: Distinct pieces of text whose ids a task remembers.
KNOWN_PIECES = 500_000
def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 bytes lie in some ranges, both ends included."""
    return np.isin(np.arange(256), [k for a, b in ranges for k in range(a, b + 1)])


#: First bytes of the characters beyond ASCII that include white space.
_MAY_BE_SPACE = _bytes((0xC2, 0xC2), (0xE1, 0xE3))
_PRINTS = _bytes((33, 126), (128, 255)) & ~_MAY_BE_SPACE
_LETTERS = _bytes((65, 90), (97, 122))
_MARKS = np.isin(np.arange(256), np.frombuffer(b",.;:!?", np.uint8))
#: Bytes of printing text, less the sign that opens special tokens.
_TEXT = _PRINTS & ~_bytes((60, 60))
#: Bytes of Latin letters: those of ASCII, and the first and further bytes of U+00C0 to U+027F.
_LATIN = _LETTERS | _bytes((128, 191), (0xC3, 0xC9))
#: How byte-level tokenizers write a byte as a character: printing ones as themselves, the others from U+0100 on.
_PLAIN = _bytes((33, 126), (161, 172), (174, 255))
_BYTE_SIGNS = np.where(_PLAIN, np.arange(256), 255 + np.cumsum(~_PLAIN)).astype("<u4")


class _Encoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece once.

    Such a tokenizer never joins what stands before a space and a printing
    character with what follows, nor a letter with a punctuation mark, nor a
    single line end with a letter. So texts can be cut there, and most pieces
    of a corpus are repeats. The ids are those of encoding whole texts.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_str(definition)
        # words of letters are never split before they are encoded, so the splitting can be left out for them
        self.words = Tokenizer.from_str(json.dumps(json.loads(definition) | {"pre_tokenizer": None}))
        marks = [self.tokenizer.id_to_token(k) or "" for k in range(self.tokenizer.get_vocab_size())]
        self.opens = np.array([m.startswith("Ġ") for m in marks])
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 20, np.uint16 if len(self.opens) <= 1 << 16 else np.uint32), 0

    def _run(self, run: np.ndarray, mark: int, words: bool = False) -> np.ndarray:
        """Ids of a long text, encoded in parts that begin with the byte ``mark``."""
        if not len(run):
            return self.ids[:0]
        marks = np.flatnonzero(run == mark)
        cuts = np.unique(marks[np.searchsorted(marks, np.arange(0, marks[-1] + 1, 1 << 12))])
        if words:
            parts = [_BYTE_SIGNS[x].tobytes().decode("utf-32-le") for x in np.split(run, cuts[1:])]
        else:
            parts = [x.tobytes().decode() for x in np.split(run, cuts[1:])]
        encoded = (self.words if words else self.tokenizer).encode_batch_fast(parts, add_special_tokens=False)
        return np.concatenate([np.array(e.ids, self.ids.dtype) for e in encoded])

    def _encode(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new pieces, given one after the other, and how many each has.

        Most pieces are encoded as one run of text. Those of kinds 0 (letters)
        and 1 (printing characters) begin with a space, and so does only the
        first id of each; those of kind 2 are letters alone and get lines of
        their own. All others, kind 3, are encoded one by one.
        """
        starts = np.cumsum(sizes) - sizes
        foreign = ~_LATIN[data]
        foreign[1:] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))  # the signs for times and divided by
        foreign = np.add.reduceat(foreign, starts, dtype=np.int64)
        spaced = (data[starts] == 32) & (sizes > 1)
        kinds = np.select([spaced & (foreign == 1), spaced & (np.add.reduceat(~_TEXT[data], starts, dtype=np.int64) == 1), foreign == 0],
                          [0, 1, 2], 3)
        order = np.argsort(kinds, kind="stable")
        groups = np.split(order, np.searchsorted(kinds[order], [1, 2, 3]))
        ids, counts = [], []
        for group, words in zip(groups[:2], (True, False)):
            ids.append(self._run(data[_expand(starts[group], sizes[group])], 32, words))
            counts.append(np.diff(np.r_[np.flatnonzero(self.opens[ids[-1]]), len(ids[-1])]))
        ends = np.cumsum(sizes[groups[2]])
        lines = self._run(np.insert(data[_expand(starts[groups[2]], sizes[groups[2]])], ends - sizes[groups[2]], 10), 10, True)
        inner = lines != self.line_end
        ids.append(lines[inner])
        counts.append(np.diff(np.r_[np.flatnonzero(~inner), len(lines)]) - 1)
        rest = [data[starts[k]:starts[k] + sizes[k]].tobytes().decode() for k in groups[3]]
        rest = [e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        ids.append(np.array([i for x in rest for i in x], self.ids.dtype))
        counts.append(np.array([len(x) for x in rest], np.int64))
        own, at = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
        own[order] = np.concatenate(counts)
        at[order] = np.cumsum(own[order]) - own[order]
        return np.concatenate(ids)[_expand(at, own)], own

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in some bytes, and how many each text has."""
        if not len(data):
            return self.ids[:0], np.zeros(len(offsets) - 1, np.int64)
        cut = np.zeros(len(data) + 1, bool)
        letter = _LETTERS[data]
        cut[:-2] = (data[:-1] == 32) & _PRINTS[data[1:]]
        cut[1:-1] |= letter[:-1] & _MARKS[data[1:]]
        cut[2:-1] |= (data[1:-1] == 10) & (data[:-2] > 32) & (data[:-2] < 0x7F) & letter[2:]
        cut[offsets] = True
        starts = np.flatnonzero(cut[:-1])
        ends = np.r_[starts[1:], len(data)]
        keys, first, own = np.unique(span_hashes(data, starts, ends, exact=True), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > KNOWN_PIECES:
            self._forget()
        place = np.searchsorted(self.keys, keys)
        new = np.r_[self.keys, np.uint64(0)][place] != keys if len(self.keys) else np.ones(len(keys), bool)
        new |= place == len(self.keys)
        if new.any():
            pieces = first[new]
            lengths = ends[pieces] - starts[pieces]
            ids, sizes = self._encode(data[_expand(starts[pieces], lengths)], lengths)
            if self.used + len(ids) > len(self.ids):
                self.ids = np.r_[self.ids, np.zeros(max(len(ids), len(self.ids)), self.ids.dtype)]
            self.ids[self.used:self.used + len(ids)] = ids
            where = self.used + np.cumsum(np.r_[0, sizes])[:-1]
            self.used += len(ids)
            self.keys = np.insert(self.keys, place[new], keys[new])
            self.at, self.sizes = np.insert(self.at, place[new], where), np.insert(self.sizes, place[new], sizes)
            place = np.searchsorted(self.keys, keys)
        place = place[own]
        sizes = self.sizes[place]
        total = np.r_[0, np.cumsum(sizes)]
        return self.ids[_expand(self.at[place], sizes)], np.diff(total[np.searchsorted(starts, offsets)])


def _expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of spans given by start and size, span after span."""
    return np.repeat(starts - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())


_ENCODERS: dict[int, _Encoder] = {}


def encoder(definition: str) -> _Encoder:
    """The encoder of a tokenizer file's content, kept for later tasks of the same worker."""
    name = zlib.crc32(definition.encode())
    if name not in _ENCODERS:
        _ENCODERS[name] = _Encoder(definition)
    return _ENCODERS[name]


def encode_documents(encode: _Encoder, texts: pa.Array, end_id: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Ids of a text column in steps: first row, end row, the ids of these rows with the end id after each, and their numbers."""
    for row, end, data, offsets in chunks(texts, STEP_BYTES):
        values, counts = encode(data, offsets)
        out = np.full(len(values) + len(counts), end_id, values.dtype)
        keep = np.ones(len(out), bool)
        keep[np.cumsum(counts + 1) - 1] = False
        out[keep] = values
        yield row, end, out, counts + 1


def read_definition(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as file:
        return json.dumps(json.load(file))


def _shards(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        width = max(1, (len(encode.opens) - 1).bit_length())
        docs: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        tokens: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            ids, lengths, values = (np.concatenate(x) for x in (docs, sizes, tokens))
            for x in (docs, sizes, tokens):
                x.clear()
            return pa.RecordBatch.from_pydict({
                "first_id": pa.array([int(ids[0])]), "n_tokens": pa.array([len(values)]),
                "ids": pa.array([ids.astype("<i8").tobytes()]), "lengths": pa.array([lengths.astype("<i8").tobytes()]),
                "tokens": pa.array([WaveletMatrix.build(values, width).to_bytes()])})

        for batch in batches:
            for row, end, out, counts in encode_documents(encode, batch.column("text"), end_id):
                docs.append(batch.column("id")[row:end].to_numpy())
                sizes.append(counts)
                tokens.append(out)
                if sum(map(len, tokens)) >= SHARD_TOKENS:
                    yield close()
        if docs:
            yield close()
    return run


def write_token_shards(documents: DataFrame, tokenizer_file: str, out: str, end_id: int = 0, id_col: str = "doc_id",
                       text_col: str = "text") -> None:
    """Encode every text and write the shards, a table of files, to a new folder.

    Null and empty texts have the end id alone. Documents with equal ids stay
    together, in no set order. The tokenizer file is a byte-level one, read
    where the query is built; no text is cut or left out.
    """
    definition = read_definition(tokenizer_file)
    (documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(_shards(definition, end_id), "first_id long, n_tokens long, ids binary, lengths binary, tokens binary")
     .write.option("compression", "none").parquet(out))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            shard, ids, lengths, tokens = (batch.column(c)[row].as_py() for c in ("shard", "ids", "lengths", "tokens"))
            ids, lengths = np.frombuffer(ids, "<i8"), np.frombuffer(lengths, "<i8")
            values = WaveletMatrix.from_bytes(tokens).to_array().astype("<u4")
            at = np.r_[0, np.cumsum(lengths)]
            raw = memoryview(values).cast("B")
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(ids), "shard": pa.array(np.full(len(ids), shard)), "start": pa.array(at[:-1]), "n_tokens": pa.array(lengths),
                "ids_crc32": pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.int64())})


def read_token_digests(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Read shards back: one row per document.

    ``start`` is the number of tokens of all documents before it, ``n_tokens``
    its own with the end id, ``ids_crc32`` the checksum of its ids as
    little-endian 32-bit numbers.
    """
    shards = spark.read.parquet(folder).withColumn("shard", F.xxhash64("first_id", "ids"))
    before = Window.orderBy("first_id", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    return (shards.select("shard", "ids", "lengths", "tokens")
            .mapInArrow(_documents, "id long, shard long, start long, n_tokens long, ids_crc32 long").join(starts, "shard")
            .select(F.col("id").alias(id_col), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def token_digests(documents: DataFrame, tokenizer_file: str | None = None, end_id: int = 0) -> DataFrame:
    """Write the corpus as token shards to a folder of this run's own and read them back."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_folder(documents.sparkSession, "token-shards")
    write_token_shards(documents, file, folder, end_id)
    return read_token_digests(documents.sparkSession, folder)
