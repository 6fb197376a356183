"""Batch encoding of texts into token ids with the ``tokenizers`` library."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from basketline.llm.words import as_bytes, counts_to_offsets

# An encoder clears its cache of tokenized words once it exceeds this size.
_MEMORY_BYTES = 32 * 2**20
_WORDS_PER_CALL = 256

# Per-word encoding is allowed only if it matches whole-text encoding on this sample.
_SPACING_SAMPLE = (
    " It's  12 o'clock,\n\tsaid the Café's owner . See example.org... or not."
)

_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class Encoder:
    """A tokenizer loaded from the string ``tokenizer_json``. It adds no special tokens and never truncates.

    ``by_word`` caches the token ids of each distinct word, which is several times faster. It gives the same
    ids if the tokenizer discards whitespace and always splits on it, and between a letter and a following
    full stop or comma. Other tokenizers are rejected.
    """

    def __init__(self, tokenizer_json: str, by_word: bool = False):
        # Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self.largest_id = max(self._tokenizer.get_vocab().values())
        if by_word:
            expected_ids = self._ids(_SPACING_SAMPLE)
            # Words never contain a newline, so a newline token can delimit each word's ids.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            self._forget()
            if self.encode(pa.array([_SPACING_SAMPLE]))[0].tolist() != expected_ids:
                raise ValueError(
                    "this tokenizer keeps white space, so it cannot be run word by word"
                )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not self._by_word:
            return [np.array(self._ids(text), np.uint32) for text in texts.to_pylist()]
        if self._words.nbytes + self._word_ids.nbytes > _MEMORY_BYTES:
            self._forget()
        (words, text_offsets), num_cached = _pretokenize(texts), len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._ids_of_words(dict_encoded.dictionary[num_cached:])]
        )
        self._words = dict_encoded.dictionary
        token_ids = self._word_ids.take(dict_encoded.indices[num_cached:])
        return np.split(
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[text_offsets[1:-1]],
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        batches = pa.ListArray.from_arrays(
            [*range(0, len(words), _WORDS_PER_CALL), len(words)], words
        )
        batch_texts = pc.binary_join(batches, "\n").to_pylist()
        ids = np.fromiter(
            chain.from_iterable(self._ids(text + "\n") for text in batch_texts),
            np.uint32,
        )
        delimiter_idx = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        return pa.ListArray.from_arrays(
            np.append(0, delimiter_idx - np.arange(len(words))),
            np.delete(ids, delimiter_idx),
        )

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space and each full stop or comma following a-z; return the words and per-text word offsets."""
    encoded = as_bytes(texts)
    content = b" ".join([b"", *encoded]).translate(_TO_SPACES)
    data = np.frombuffer(content, np.uint8)
    split_mask = data == ord(" ")
    split_mask[1:] |= (
        ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        & (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
    )
    offsets = np.append(np.flatnonzero(split_mask), len(content)).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )
    return words, np.searchsorted(
        offsets, counts_to_offsets([len(text) + 1 for text in encoded])
    )
