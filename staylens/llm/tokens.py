"""Turning texts into token ids inside a task, with a tokenizer of the ``tokenizers`` library.

Ids are kept as bytes, four little-endian ones per id, from here to the training sequences.
"""

import itertools
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from staylens.llm.ragged import lengths_to_bounds

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_WORDS = 1_000_000

# Latin-1 letters, which Unicode normalisation leaves alone and which lower-case one to one.
_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x100)]))
)
_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's  ÉTÉ, été;\tStraße 12,5%!\n“Ünï-code” é ΟΔΟΣ 東京 don't Ab'... <|endoftext|>x "


def build_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """A function from texts to their ids, for a tokenizer's JSON definition; null is empty.

    A lower-casing tokenizer that marks word ends gives a word the same ids wherever it stands, so
    it is asked once per distinct word, which is several times faster. A probe text confirms that
    the ids are the same. All other tokenizers get whole texts.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if getattr(tokenizer.model, "end_of_word_suffix", None):
        by_word = WordEncoder(tokenizer)
        probe = pa.array([_PROBE_TEXT])
        if by_word.agrees_on(probe):
            return by_word.encode
    return lambda texts: encode_full_texts(tokenizer, texts)


def encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """The ids of each text, straight from the tokenizer and without its special tokens."""
    ids, lengths = _run_tokenizer(tokenizer, texts.fill_null("").to_pylist())
    return ids_to_binary(ids, lengths_to_bounds(lengths))


def ids_to_binary(ids: np.ndarray | pa.Buffer, bounds: np.ndarray) -> pa.Array:
    """Flat ids as a binary column with a row between every two bounds."""
    offsets = pa.array(bounds * ID_TYPE.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(ids)]
    )


class WordEncoder:
    """Encodes the distinct words of a batch, and assembles the texts from them.

    A *plain* word is letters and then perhaps punctuation. Its letters are lowered here and go
    straight to the tokenizer's model, and the last ``MAX_REMEMBERED_WORDS`` or so are remembered.
    Everything else passes through the whole tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        split = tokenizer.pre_tokenizer or pre_tokenizers.WhitespaceSplit()
        self._spelling = {
            ord(letter): "".join(piece for piece, _ in split.pre_tokenize_str(letter))
            for letter in _LETTERS
        }
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [id_ for token, id_ in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self._forget()

    def agrees_on(self, texts: pa.Array) -> bool:
        """Whether these texts get the ids that the tokenizer gives them as a whole."""
        try:
            return self.encode(texts).equals(encode_full_texts(self._tokenizer, texts))
        except pa.ArrowIndexError:
            return False

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        ids = _map_distinct(words.flatten(), self._encode_words)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        letters = pc.ascii_rtrim(words, string.punctuation)
        is_plain = pc.match_substring_regex(letters, f"^[{_LETTERS}]+$")
        stems = pc.utf8_lower(pc.if_else(is_plain, letters, None))
        rests = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), words)
        return pc.binary_join_element_wise(
            _map_distinct(stems, self._recall).fill_null(b""),
            _map_distinct(
                rests, lambda distinct: encode_full_texts(self._tokenizer, distinct)
            ),
            b"",
        )

    def _recall(self, stems: pa.Array) -> pa.Array:
        if len(self._stems) > MAX_REMEMBERED_WORDS:
            self._forget()
        known = len(self._stems)
        coded = pa.concat_arrays([self._stems, stems]).dictionary_encode()
        self._stems = coded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_stems(self._stems[known:])]
        )
        return self._ids.take(coded.indices[known:])

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        bounds = np.append(np.arange(0, len(stems), _WORDS_PER_CALL), len(stems))
        lines = pc.binary_join(
            pa.ListArray.from_arrays(bounds.astype(np.int32), stems), " "
        )
        ids, _ = _run_tokenizer(
            self._model, [line.translate(self._spelling) for line in lines.to_pylist()]
        )
        return ids_to_binary(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )

    def _forget(self) -> None:
        self._stems, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())


def _map_distinct(
    values: pa.Array, compute: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    coded = values.dictionary_encode()
    return compute(coded.dictionary).take(coded.indices)


def _run_tokenizer(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each text has. One text per call keeps to the task's core."""
    each = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    lengths = np.fromiter(map(len, each), np.int64)
    return (
        np.fromiter(itertools.chain.from_iterable(each), ID_TYPE, lengths.sum()),
        lengths,
    )
