"""Token ids of texts by a tokenizer that drops white space, encoding each word once."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

ID = np.dtype("<u4")        # token ids are kept as the bytes of little-endian 32-bit numbers
KNOWN_WORDS = 400_000       # words that are kept with their ids
KEPT_CHARS = 64             # longer words are encoded each time
JOINED_WORDS = 200          # new words that the tokenizer gets as one text
WORD_END = "</w>"           # how the vocabulary marks the last token of a word


class WordIds:
    """Ids of whole texts, put together from the ids of their words.

    The tokenizer must cut at white space and drop it, so that a text's ids are those of its words in order. Words are cut
    at spaces and line feeds; other white space stays inside a word and is left to the tokenizer.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {"": b""}

    def encoded(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text by the tokenizer itself."""
        return [np.array(e.ids, ID) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of words that hold only letters. Many of them are encoded as one text, which is cut at its word ends."""
        groups = [words[i:i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
        for group, ids in zip(groups, self.encoded([" ".join(group) for group in groups])):
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(group):
                data, places = ids.tobytes(), (ends * ID.itemsize).tolist()
                yield from zip(group, [data[a:b] for a, b in zip([0, *places], places)])
            else:       # a letter that the tokenizer takes apart
                yield from zip(group, [ids.tobytes() for ids in self.encoded(group)])

    def learn(self, words: set[str]) -> list[str]:
        """Add the ids of new words; returns the long ones, to be forgotten after use.

        Marks at the end of a word are tokens of their own, so the rest of the word is encoded once for all its endings.
        """
        marked = {word: word.rstrip(string.punctuation) for word in words if not word.isalpha()}
        marked = {word: rest for word, rest in marked.items() if rest.isalpha()}
        parts = (words - marked.keys()).union(marked.values(), {word[len(rest):] for word, rest in marked.items()})
        new = parts - self.known.keys()
        plain = [part for part in new if part.isalpha()]
        other = [part for part in new if not part.isalpha()]
        known = self.known
        known.update(self._plain(plain))
        known.update(zip(other, [ids.tobytes() for ids in self.encoded(other)]))
        known.update([(word, known[rest] + known[word[len(rest):]]) for word, rest in marked.items()])
        return [word for word in new | words if len(word) > KEPT_CHARS]

    def of(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as bytes."""
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*cut) - self.known.keys()
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {"": b""}
            new = set().union(*cut) - self.known.keys()
        long = self.learn(new)
        ids = [b"".join(map(self.known.__getitem__, words)) for words in cut]
        for word in long:
            self.known.pop(word, None)
        return ids
