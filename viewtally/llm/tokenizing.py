"""Tokenization with a ``tokenizers`` vocabulary, caching the token ids of each distinct word.

Most tokenizers never merge a word with the following space or punctuation, so a text can be encoded by concatenating
the ids of its words. Words repeat so often that cache lookups are several times faster than encoding every text.

Cache misses dominate the remaining time. If the tokenizer is known not to split a run of letters, such *plain* words
are passed directly to its model, which takes less than half the time of the full pipeline.
"""

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from viewtally.llm.arrays import to_byte_buffer, from_byte_buffer, lengths_to_offsets
from viewtally.llm.frames import shared
from viewtally.llm.word_cache import WordCache

SLICE_BYTES = 4 * 2**20
REMEMBERED_BYTES = 64 * 2**20
_WORDS_PER_CALL = 32
_WORDS_AT_ONCE = 8_192
_ID_TYPE = np.dtype(np.int32)

# Word-level encoding is enabled only if it matches full-text encoding on these probe texts.
_PROBES = [
    "It's one of the  best, isn't it?! Yes... e.g. at 3.14: a;b\n\nNew York.\n  indented\ttab end. ",
    " é è\N{NO-BREAK SPACE} ß, 中文 。 ΟΔΟΣ. x \N{COMBINING ACUTE ACCENT} 😀 \r\n});\nself.name = f(x):\n",
]

_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x800))))
# Pipeline steps that never split a run of these letters and transform each letter independently of its context.
_LETTERWISE_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
    },
    {"type": "ByteLevel", "add_prefix_space": False},
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str, end_id: int) -> Broadcast:
    """Broadcast an ``Encoder`` built from a vocabulary file. The file only needs to exist on the driver."""
    return shared(spark, Encoder(Path(path).read_text(encoding="utf-8"), end_id))


class Encoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)`` and appends ``end_id`` to each.

    Truncation and padding are always disabled, regardless of the settings in the vocabulary file.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._end_id = end_id
        self._cache = None

        disabled_options = dict.fromkeys(["truncation", "padding", "post_processor"])
        config = json.loads(tokenizer_json) | disabled_options
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self._spelling = (
            _build_char_mapping(self._tokenizer)
            if _preserves_letter_runs(config)
            else {}
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes = pa.array(
            _PROBES + [f"a {token.content} b{token.content}." for token in added_tokens]
        )
        text_ids = self._encode_whole(probes)
        word_ids = self._encode_whole(_split_words(probes)[0])
        self.by_words = text_ids.values.equals(word_ids.values) and text_ids.equals(
            self._encode_by_words(probes)
        )
        # Drop the cache so it is not serialised; each worker builds its own.
        self._cache = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets delimiting each text. Nulls are treated as empty."""
        encoded = (
            self._encode_by_words(texts) if self.by_words else self._encode_whole(texts)
        )
        offsets = encoded.offsets.to_numpy()
        return np.insert(
            encoded.values.to_numpy(), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array((encoding.ids for encoding in encodings), pa.list_(pa.int32()))

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = _split_words(texts)
        words = words.dictionary_encode()
        ids, offsets = to_byte_buffer(
            self._look_up(words.dictionary).take(words.indices)
        )
        return pa.ListArray.from_arrays(
            offsets[text_offsets] // _ID_TYPE.itemsize, ids.view(_ID_TYPE)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``. If the cache exceeds its size limit, evict all other words."""
        self._cache = self._cache or WordCache()
        ids = self._cache.look_up(words, self._encode_words)
        if self._cache.nbytes > REMEMBERED_BYTES:
            self._cache = WordCache()
            self._cache.look_up(words, lambda _: ids)
        # Arrow's pool would otherwise retain the memory of the temporary arrays.
        pa.default_memory_pool().release_unused()
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as binary, which Arrow copies in bulk; lists are copied element by element."""
        is_plain, chunks = self._is_plain(words), []
        for encode, mask in (
            (self._encode_plain, is_plain),
            (self._encode_in_runs, ~is_plain),
        ):
            subset = words.filter(mask)
            chunks += [
                encode(subset[i : i + _WORDS_AT_ONCE])
                for i in range(0, len(subset), _WORDS_AT_ONCE)
            ]
        indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays(chunks).take(indices)

    def _is_plain(self, words: pa.Array) -> np.ndarray:
        if not self._spelling:
            return np.zeros(len(words), bool)
        charset = "".join(map(chr, self._spelling))
        return pc.match_substring_regex(
            words, f"^[{charset}][{charset.strip()}]+$"
        ).to_numpy(zero_copy_only=False)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words.to_numpy(zero_copy_only=False):
            ids += [token.id for token in tokenize(word.translate(self._spelling))]
            offsets.append(len(ids))
        return _ids_to_binary(ids, np.array(offsets))

    def _encode_in_runs(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches for speed, joining them only where the word boundary is preserved."""
        data, offsets = to_byte_buffer(words)
        is_batch_start = ~_mark_word_boundaries(data)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = is_batch_start[-1] = True
        char_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        texts = from_byte_buffer(data, offsets[is_batch_start], pa.string()).to_pylist()

        ids, token_starts = [], []
        for text, base_offset in zip(texts, char_offsets[is_batch_start].tolist()):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            token_starts += [base_offset + start for start, _ in encoding.offsets]
        return _ids_to_binary(ids, np.searchsorted(token_starts, char_offsets))


def _ids_to_binary(ids: list[int], offsets: np.ndarray) -> pa.Array:
    return from_byte_buffer(
        np.array(ids, _ID_TYPE), offsets * _ID_TYPE.itemsize, pa.binary()
    ).cast(pa.large_binary())


def _preserves_letter_runs(config: dict) -> bool:
    """Check that all pre-model steps match ``_LETTERWISE_STEPS`` and no added token can occur in a run of letters."""
    steps = []
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := config.get(stage):
            steps += step.get(sequence_key, [step])
    all_supported = all(
        any(supported.items() <= step.items() for supported in _LETTERWISE_STEPS)
        for step in steps
    )
    added_token_chars = (
        set(token["content"]) for token in config.get("added_tokens", [])
    )
    return all_supported and not any(
        characters.isdisjoint(string.punctuation) for characters in added_token_chars
    )


def _build_char_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map letters and leading whitespace to their model input, skipping any that are split from a following letter."""
    mapping = {}
    for character in " \n" + _LETTERS:
        text = (
            tokenizer.normalizer.normalize_str(f"{character}a")
            if tokenizer.normalizer
            else f"{character}a"
        )
        pre_tokens = (
            tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if tokenizer.pre_tokenizer
            else []
        )
        if len(pre_tokens) == 1 and pre_tokens[0][0].endswith("a"):
            mapping[ord(character)] = pre_tokens[0][0].removesuffix("a")
    return mapping


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and the offsets delimiting each text's words."""
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = _mark_word_boundaries(data)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, word_offsets, pa.string()), np.searchsorted(
        word_offsets, text_offsets
    )


def _mark_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a word boundary mask: a space or line feed after non-whitespace, or a period or comma after a-z."""
    padded = np.pad(data, (2, 1))
    prev2 = padded[:-2]
    prev = padded[1:-1]
    curr = padded[2:]
    after_letter = (prev >= ord("a")) & (prev <= ord("z"))
    # U+00C0 to U+07FF (two-byte UTF-8 with lead byte C3 to DF) contains no whitespace.
    after_non_space = ((prev > ord(" ")) & (prev <= ord("~"))) | (
        (prev2 >= 0xC3) & (prev2 <= 0xDF)
    )
    is_space = (curr == ord(" ")) | (curr == ord("\n"))
    is_punctuation = (curr == ord(".")) | (curr == ord(","))
    return (is_space & after_non_space) | (is_punctuation & after_letter)
