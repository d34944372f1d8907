"""BPE encoding that reuses the encoding of text chunks shared by many documents.

Texts are cut where a rolling hash of the last few bytes has a given pattern, so
equal passages give equal chunks wherever they stand.  A chunk is encoded once in
each Python worker and its ids are reused.  A cut may fall inside a word, which
would spoil the ids on both sides; so the text around each cut, from the white
space before it to the white space after it, is encoded on its own.  The
vocabularies meant here never let a token span white space, so both ends of that
stretch agree with the encoding of the whole text, and so does the result.  For the same
reason a new chunk is put together from the words that are known, and only the
others are encoded.
"""

import os
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.documents import map_texts, read_documents
from shoplens.llm.rolling import rolling_hash

VOCABULARY = "word_bpe_49k.json"
#: A cut every 512 bytes on average.
CUT_BITS = 9
#: Beyond so many known words, and so many bytes of known chunks, a Python worker forgets all but the latest.
KNOWN_WORDS = 400_000
KNOWN_CHUNK_BYTES = 4_000_000
#: Ids of a text take many times its room while they are handled, so few texts are taken at a time.
CALL_BYTES = 500_000
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def stretches(data: bytes) -> list[bytes]:
    """Splits UTF-8 text into the insides of its chunks and, between them, the words that a cut falls into."""
    codes = np.frombuffer(data, np.uint8)
    cuts = np.flatnonzero(rolling_hash(codes) >> np.uint32(32 - CUT_BITS) == 0) + 1
    spaces = np.flatnonzero(WHITE_SPACE[codes])
    after = np.searchsorted(spaces, cuts)
    left = np.where(after > 0, spaces[after - 1], 0) if len(spaces) else np.zeros(len(cuts), int)
    right = np.append(spaces, len(data))[after]
    bounds = np.unique(np.concatenate([[0], left, right, [len(data)]])).tolist()
    return [data[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


class ChunkEncoder:
    """Encodes texts with one vocabulary and remembers, within a limit, the ids of chunks and words."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = [token.content.encode() for token in special.values()]
        self.separator = next(iter(special), None)
        # Ids are kept as packed 32-bit numbers.
        self.chunks: dict[bytes, bytes] = {}
        self.chunk_bytes = 0
        self.words: dict[bytes, bytes] = {}

    def learn(self, words: list[bytes]) -> None:
        """Encodes new words: all in one text, with a special token between them, but for those that contain one."""
        alone = [word for word in words if self.separator is None or any(token in word for token in self.special)]
        encoded = self.tokenizer.encode_batch_fast([word.decode() for word in alone], add_special_tokens=False)
        self.words.update((word, np.array(e.ids, np.int32).tobytes()) for word, e in zip(alone, encoded, strict=True))
        joined = [word for word in words if word not in self.words]
        if joined:
            text = self.tokenizer.id_to_token(self.separator).join([word.decode() for word in joined])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
            ends = [*np.flatnonzero(ids == self.separator).tolist(), len(ids)]
            packed, size = ids.tobytes(), ids.itemsize
            starts = [0, *(end + 1 for end in ends[:-1])]
            self.words.update((word, packed[a * size : b * size]) for word, a, b in zip(joined, starts, ends, strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without added special tokens."""
        parts = [stretches(text.encode()) for text in texts]
        new = {part: part.split() for split in parts for part in split if part not in self.chunks}
        self.learn(list({word for split in new.values() for word in split if word not in self.words}))
        made = {part: b"".join([self.words[word] for word in split]) for part, split in new.items()}
        self.chunks.update(made)
        ids = [np.frombuffer(b"".join([self.chunks[part] for part in split]), np.int32) for split in parts]
        self.chunk_bytes += sum(map(len, new))
        if self.chunk_bytes > KNOWN_CHUNK_BYTES:
            self.chunks, self.chunk_bytes = made, sum(map(len, made))
        if len(self.words) > KNOWN_WORDS:
            self.words = {word: self.words[word] for split in new.values() for word in split}
        return ids


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> ChunkEncoder:
    """One encoder per Python worker and vocabulary, so that its memory serves every task there."""
    return ChunkEncoder(vocabulary)


def encoded(docs: DataFrame, vocabulary: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every document with ``ids``, its token ids, and ``decoded``, the text they stand for.

    The ids are those of the tokenizers library for the whole text without
    added special tokens; decoding keeps special tokens.  A null or empty text
    has no ids.  ``vocabulary`` is the path of a tokenizer file that every
    executor can open.
    """

    def work(texts: list[str]) -> tuple[list[np.ndarray], list[str]]:
        own = encoder(vocabulary)
        ids = own.encode(texts)
        return ids, own.tokenizer.decode_batch([i.tolist() for i in ids], skip_special_tokens=False)

    return map_texts(docs, "ids array<int>, decoded string", work, keep, CALL_BYTES)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them."""
    return encoded(read_documents(spark, data_dir), default_vocabulary()).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
