"""Generate counterfactual sentences by swapping identity terms."""

import re
from collections.abc import Iterator, Sequence

# Neutral identity terms. Terms in the same entry are interchangeable in a sentence.
IDENTITY_GROUPS = (
    "gay straight lesbian bisexual transgender queer homosexual heterosexual nonbinary",
    "christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "christians muslims jews hindus buddhists sikhs catholics protestants atheists",
    "black white asian latino hispanic arab african european indigenous",
    "american mexican indian chinese japanese russian german french nigerian",
    "americans mexicans indians africans asians arabs europeans immigrants refugees",
    "man woman boy girl",
    "men women boys girls",
    "male female",
    "deaf blind disabled autistic elderly young",
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


class IdentitySwapper:
    """Swaps identity terms within ``groups``, each a string of space-separated lower-case words."""

    def __init__(self, groups: Sequence[str] = IDENTITY_GROUPS):
        term_groups = [group.split() for group in groups]
        self._others = {
            term: terms[index + 1 :] + terms[:index]
            for terms in term_groups
            for index, term in enumerate(terms)
        }

    def counterfactuals(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield an (original, counterfactual) sentence pair for every identity term substitution.

        Both are lower-cased and stripped of punctuation, which the classifier also ignores.
        """
        for sentence in dict.fromkeys(_SENTENCE_PATTERN.findall(text.lower())):
            words = re.findall(r"[^\W_]+", sentence)
            for term in sorted(self._others.keys() & words):
                for replacement in self._others[term]:
                    yield " ".join(words), " ".join(
                        replacement if w == term else w for w in words
                    )
