"""Wrappers for using ``tokenizers`` and ``sentencepiece`` tokenizer files inside Spark tasks.

Texts are encoded in full, without BOS or EOS tokens, truncation or padding.
"""

import hashlib
import json
import os
import re
from array import array
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# The pipeline of word-level BPE tokenizers. It drops whitespace, and no token spans whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin letters that this pipeline maps independently and that never combine with each other.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ž"
_SIMPLE_WORD_PATTERN = rf"^(?P<letters>[{_LETTERS}]+)(?P<mark>[.,]?)$"
_MAX_CACHE_BYTES = 32 << 20


class HuggingFaceEncoder:
    """An encoder backed by the Hugging Face ``tokenizers`` library."""

    library = "tokenizers"

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.id_count = max(self._tokenizer.get_vocab().values()) + 1
        self.id_type = _get_id_typecode(self.id_count)
        self._words = (
            _CachingWordEncoder(self, self._tokenizer)
            if self._works_by_word(json.loads(content))
            else None
        )

    def _works_by_word(self, config: dict) -> bool:
        return (
            config.get("normalizer")
            == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
            and config.get("pre_tokenizer")
            == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
            and not config["model"].get("dropout")
            and all(re.fullmatch(r"<\S+>", token) for token in self._special)
        )

    def encode(self, text: bytes) -> array:
        """Return the token ids of a text."""
        return array(
            self.id_type,
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids,
        )

    def encode_all(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Return each text's packed token ids, encoding each distinct word only once if the tokenizer allows it."""
        if self._words is None:
            return _encode_each(self, texts)
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        distinct = words.values.dictionary_encode()
        packed_ids = self._words.encode(distinct.dictionary).take(distinct.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, packed_ids), b"")

    def normal_form(self, text: bytes) -> bytes:
        """Return a normalised form of the text. Texts with the same form have the same token ids."""
        normalizer = self._tokenizer.normalizer
        decoded = text.decode(errors="replace")
        # Special tokens are matched before normalisation, so a text containing one is left unnormalised.
        if normalizer is None or any(token in decoded for token in self._special):
            return b"=" + text
        return b"~" + normalizer.normalize_str(decoded).encode()


class SentencePieceEncoder:
    """An encoder backed by the ``sentencepiece`` library."""

    library = "sentencepiece"

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self.id_count = self._model.get_piece_size()
        self.id_type = _get_id_typecode(self.id_count)

    def encode(self, text: bytes) -> array:
        """Return the token ids of a text."""
        return array(self.id_type, self._model.encode(text.decode(errors="replace")))

    def encode_all(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Return each text's packed token ids."""
        return _encode_each(self, texts)

    def normal_form(self, text: bytes) -> bytes:
        """Return a normalised form of the text. Texts with the same form have the same token ids."""
        return self._model.normalize(text.decode(errors="replace")).encode()


Encoder = HuggingFaceEncoder | SentencePieceEncoder
_ENCODERS_BY_EXTENSION = {".json": HuggingFaceEncoder, ".model": SentencePieceEncoder}
# This process's most recently used encoder, keyed by version and reused across tasks.
_encoder_cache: dict[str, Encoder] = {}


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer file broadcast to the executors, so they do not need a local copy.

    Attributes:
        version: a digest of the file contents and the tokenizer library's version.
    """

    kind: type[Encoder]
    content: Broadcast
    version: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SharedTokenizer":
        """Read a ``.json`` or ``.model`` file. A bare file name is looked up in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if os.path.dirname(path)
            else Path(os.environ["TOKENIZER_DIR"], path)
        )
        if file.suffix not in _ENCODERS_BY_EXTENSION:
            raise ValueError(
                f"a tokenizer file ends in one of {sorted(_ENCODERS_BY_EXTENSION)}, unlike {path!r}"
            )
        encoder_cls = _ENCODERS_BY_EXTENSION[file.suffix]
        content = file.read_bytes()
        digest = hashlib.sha256(
            f"{encoder_cls.library} {version(encoder_cls.library)}\n".encode() + content
        )
        return cls(
            encoder_cls, spark.sparkContext.broadcast(content), digest.hexdigest()
        )

    @property
    def encoder(self) -> Encoder:
        if self.version not in _encoder_cache:
            _encoder_cache.clear()
            _encoder_cache[self.version] = self.kind(self.content.value)
        return _encoder_cache[self.version]


class _CachingWordEncoder:
    """Encodes individual words, caching the token ids of letter runs across batches."""

    def __init__(self, encoder: HuggingFaceEncoder, tokenizer: Tokenizer):
        self._whole = encoder
        self._tokenize = tokenizer.model.tokenize
        letters = re.findall(
            f"[{_LETTERS}]", "".join(map(chr, range(ord(max(_LETTERS)) + 1)))
        )
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(" ".join(letters))
        )
        self._spelling = {
            ord(letter): pre_token
            for letter, (pre_token, _) in zip(letters, pre_tokens, strict=True)
        }
        self._forget()

    def encode(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return each word's packed token ids. Words not matching ``_SIMPLE_WORD_PATTERN`` use the full tokenizer."""
        matches = pc.extract_regex(words, _SIMPLE_WORD_PATTERN)
        letters, punctuation = matches.flatten()
        rest = pc.coalesce(punctuation, words).view(pa.binary()).dictionary_encode()
        runs = pc.ascii_lower(letters.fill_null("")).dictionary_encode()
        run_ids = self._encode_runs(runs.dictionary).take(runs.indices)
        return pc.binary_join_element_wise(
            run_ids, _encode_each(self._whole, rest.dictionary).take(rest.indices), b""
        )

    def _encode_runs(self, runs: pa.StringArray) -> pa.BinaryArray:
        if self._runs.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        indices = pc.index_in(runs, self._runs).fill_null(-1).to_numpy().copy()
        misses = runs.filter(indices < 0)
        id_type = self._whole.id_type
        indices[indices < 0] = range(len(self._runs), len(self._runs) + len(misses))
        pre_tokens = (
            run if run.isascii() else run.translate(self._spelling)
            for run in misses.to_numpy(False)
        )
        ids = [
            array(id_type, [token.id for token in tokens]).tobytes()
            for tokens in map(self._tokenize, pre_tokens)
        ]
        self._runs = pa.concat_arrays([self._runs, misses])
        self._ids = pa.concat_arrays([self._ids, pa.array(ids, pa.binary())])
        return self._ids.take(indices)

    def _forget(self) -> None:
        self._runs, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())


def _encode_each(encoder: Encoder, texts: pa.BinaryArray) -> pa.BinaryArray:
    return pa.array(
        [encoder.encode(text.as_py()).tobytes() for text in texts], pa.binary()
    )


def _get_id_typecode(vocab_size: int) -> str:
    """Return the ``array`` type code of the narrowest unsigned integer (16 or 32 bits) that fits all token ids."""
    return "H" if vocab_size <= 1 << 16 else "I"
