"""Encode texts as token ids within a Spark task, using a pretrained tokenizer."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from eventlake.llm.arrays import lengths_to_offsets

# Tokenizer output takes about 100 bytes per token, so limit the input per call to bound memory use.
CHARACTERS_PER_CALL = 1 << 18

# A pre-tokenizer that keeps only matches of this pattern drops all whitespace and passes each run
# of letters to the model as a single pre-token.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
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
# These normalizers never act across whitespace, and normalize each plain letter independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# A plain word consists of Latin, Greek or Cyrillic letters, plus optional trailing punctuation.
PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x250), *range(0x386, 0x482)]))
)
TRAILING_PUNCTUATION = ".,;:!?"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Vocabulary:
        """Load the definition on the driver, so executors do not need a copy of the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encoder_class(self) -> type[Encoder]:
        """Return the faster ``WordwiseEncoder`` if it would give identical ids, else ``Encoder``."""
        config = json.loads(self.definition)
        normalizers = _get_stage_steps(config["normalizer"], "normalizers")
        added_tokens = [token["content"] for token in config["added_tokens"]]
        is_wordwise = (
            _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
            == _WORDWISE_SPLITTERS
            and all(step in _WORDWISE_NORMALIZERS for step in normalizers)
            and all(
                t.split() == [t] and t.strip(PLAIN_LETTERS + TRAILING_PUNCTUATION)
                for t in added_tokens
            )
            and not config["model"].get("dropout")
        )
        return WordwiseEncoder if is_wordwise else Encoder


class Encoder:
    """Encodes each text by running it through the full tokenizer pipeline."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets, with the end id after each text."""
        ids = self._ids_of(texts)
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(ids.flatten().to_numpy(), offsets[1:], self._end_id)
        return terminated_ids, offsets + np.arange(len(offsets))

    def _ids_of(self, texts: pa.Array) -> pa.ListArray:
        return self._through_all_stages(texts.to_pylist())

    def _through_all_stages(self, texts: Sequence[str]) -> pa.ListArray:
        batch_indices = (
            lengths_to_offsets([len(text) for text in texts])[:-1]
            // CHARACTERS_PER_CALL
        )
        batch_bounds = [0, *np.flatnonzero(np.diff(batch_indices)) + 1, len(texts)]
        ids, lengths = [], []
        for start, end in zip(batch_bounds, batch_bounds[1:]):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start:end], add_special_tokens=False
            )
            lengths += map(len, encodings)
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), np.concatenate(ids)
        )


class WordwiseEncoder(Encoder):
    """Encodes each distinct word only once per call.

    Normalization and pre-tokenization cost more than the model itself. For plain words, both are
    replaced by a per-character lookup table precomputed from the tokenizer's own stages.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__(vocabulary)
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = {
            c: normalizer.normalize_str(c) if normalizer else c for c in PLAIN_LETTERS
        }
        self._letters = "".join(c for c in PLAIN_LETTERS if normalized[c].isalpha())
        self._spelling = {
            ord(c): pre_tokenizer.pre_tokenize_str(normalized[c])[0][0]
            for c in self._letters
        }

    def _ids_of(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        return _concat_lists(
            _encode_distinct(words.flatten(), self._ids_of_words), words.offsets
        )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        stems = pc.utf8_rtrim(words, TRAILING_PUNCTUATION)
        suffixes = pc.utf8_ltrim(words, self._letters)
        is_plain = pc.equal(pc.utf8_ltrim(suffixes, TRAILING_PUNCTUATION), "")
        encoded_parts = [
            _encode_distinct(pc.if_else(is_plain, stems, ""), self._ids_of_stems),
            _encode_distinct(pc.if_else(is_plain, suffixes, words), super()._ids_of),
        ]
        interleaved = pa.concat_arrays(encoded_parts).take(
            np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        )
        return _concat_lists(interleaved, 2 * np.arange(len(words) + 1))

    def _ids_of_stems(self, stems: pa.Array) -> pa.ListArray:
        pre_tokens = [
            stem.translate(self._spelling)
            for stem in stems.to_numpy(zero_copy_only=False)
        ]
        return _encode_distinct(
            pa.array(pre_tokens, pa.string()), self._through_the_model
        )

    def _through_the_model(self, pre_tokens: pa.Array) -> pa.ListArray:
        ids, offsets = [], [0]
        for tokens in map(
            self._tokenizer.model.tokenize, pre_tokens.to_numpy(zero_copy_only=False)
        ):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(ids, pa.uint32())
        )


def _encode_distinct(
    strings: pa.Array, encode_fn: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    dict_array = strings.dictionary_encode()
    return encode_fn(dict_array.dictionary).take(dict_array.indices)


def _concat_lists(ids: pa.ListArray, offsets: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.flatten())


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []
