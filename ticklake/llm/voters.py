"""Cheap, noisy toxicity labelling functions (voters): word lists, regexes and mined lexicons."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.arrays import (
    Ragged,
    to_code_points,
    folded_alphanumeric,
    translate,
    word_hashes,
)

# Prefix lengths used for stemming, so that inflected forms of a word match each other.
STEM_LENGTHS = (5, 7)

# Capped because the label model holds all 2**MAX_VOTERS possible ballots.
MAX_VOTERS = 20

# The lower confidence bound of a mined term's toxic rate must exceed the base rate by this
# fraction of the gap between the base rate and 1.
_MIN_LIFT = 0.4
_Z_SCORE = 2.0


@dataclass(frozen=True)
class LexiconVoter:
    """Flags texts that contain any of `words`, ignoring case.

    If `stem` is set, only the first `stem` characters of each word are compared.
    """

    name: str
    words: Sequence[str]
    stem: int | None = None


@dataclass(frozen=True)
class RegexVoter:
    """Flags texts that contain a match for an RE2 expression, ignoring case."""

    name: str
    regex: str


Voter = LexiconVoter | RegexVoter

# Common abusive words and phrases in English.
ENGLISH_VOTERS = (
    LexiconVoter(
        "stupidity", "cretin dimwit dumbass halfwit idiot imbecile moron stupid".split()
    ),
    LexiconVoter(
        "contempt", "clown creep jerk loser lowlife pathetic worthless".split()
    ),
    LexiconVoter(
        "disgust", "disgusting filth repulsive scum scumbag trash vermin vile".split()
    ),
    LexiconVoter(
        "obscenity", "asshole bastard bitch bullshit fuck fucking shit".split()
    ),
    RegexVoter(
        "personal attack",
        r"\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:dumb|fool|idiot|loser|moron|stupid|ugly)\b",
    ),
    RegexVoter(
        "threat", r"\b(?:i(?:'ll| will) (?:hurt|kill) you|kill yourself|hope you die)\b"
    ),
    RegexVoter(
        "dismissal", r"\b(?:go to hell|i hate you|nobody likes you|screw you|shut up)\b"
    ),
    RegexVoter(
        "masked abuse",
        r"\b(?:f[*#@]+c?k|sh[*#@1!]t|b[*#@1!]tch|[i1]d[1!*][o0]t|m0r[o0]n)",
    ),
)


class VoterEnsemble:
    """Applies voters to batches of texts. A ballot is a bitmask with voter `i`'s vote in bit `i`."""

    def __init__(self, voters: Sequence[Voter]):
        if len(voters) > MAX_VOTERS:
            raise ValueError(
                f"At most {MAX_VOTERS} voters fit a ballot, mined lexicons included."
            )
        self.voters = tuple(voters)
        self._listed = {
            bit: word_hashes(
                _normalise_characters(pa.array(voter.words, pa.string())), voter.stem
            ).values
            for bit, voter in enumerate(voters)
            if isinstance(voter, LexiconVoter)
        }

    def ballots(self, texts: pa.Array) -> pa.Array:
        """Return the ballot bitmask for each text."""
        code_points = _normalise_characters(texts)
        stem_lengths = {self.voters[bit].stem for bit in self._listed}
        hashes_by_stem = {stem: word_hashes(code_points, stem) for stem in stem_lengths}
        ballots = np.zeros(len(texts), np.int32)
        for bit, voter in enumerate(self.voters):
            if isinstance(voter, LexiconVoter):
                matches = pc.is_in(
                    hashes_by_stem[voter.stem].values, pa.array(self._listed[bit])
                )
                flags = (
                    hashes_by_stem[voter.stem].holding(np.asarray(matches)).sums() > 0
                )
            else:
                matches = pc.match_substring_regex(texts, voter.regex, ignore_case=True)
                flags = np.asarray(matches.fill_null(False))
            ballots[flags] |= 1 << bit
        return pa.array(ballots)

    def votes(self, ballots: np.ndarray) -> np.ndarray:
        """Unpack ballots into a binary matrix with one row per ballot and one column per voter."""
        return ballots[:, None] >> np.arange(len(self.voters)) & 1


def mine_lexicons(
    labelled_df: DataFrame, max_terms: int = 10_000
) -> list[LexiconVoter]:
    """Build lexicons of the words and stems in `text` that are associated with `label` 1.

    These substitute for hand-written lists in languages that have none. Terms are counted over all
    rows, and the top `max_terms` by lift are considered. Benign words in a heavily duplicated toxic
    text also have high lift, so each term is evaluated only on texts with no higher-ranked term.
    It is *leading* if most of those texts are toxic, dropped if not, and *accompanying* if there
    are no such texts.
    """
    base_rate = labelled_df.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return []
    stem_lengths = (None, *STEM_LENGTHS)
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    terms = F.array(*(_distinct_stems(F.col("words"), stem) for stem in stem_lengths))
    terms_by_kind = labelled_df.select(
        "label", F.array_remove(words, "").alias("words")
    ).select("label", F.posexplode(terms).alias("kind", "terms"))
    top_terms = _rank_terms_by_lift(terms_by_kind, base_rate).limit(max_terms).collect()
    ranked_terms = [
        [row.term for row in top_terms if row.kind == kind]
        for kind in range(len(stem_lengths))
    ]
    is_precise = {
        (kind, term): passed
        for kind, term, passed in _check_term_precision(
            terms_by_kind, ranked_terms
        ).collect()
    }
    lexicons = (
        LexiconVoter(
            f"{role} {f'stems of {stem}' if stem else 'words'}",
            [
                term
                for term in ranked_terms[kind]
                if is_precise.get((kind, term)) is expected
            ],
            stem,
        )
        for kind, stem in enumerate(stem_lengths)
        for role, expected in (("leading", True), ("accompanying", None))
    )
    return [lexicon for lexicon in lexicons if lexicon.words]


def _rank_terms_by_lift(terms_by_kind: DataFrame, base_rate: float) -> DataFrame:
    rate_lower_bound = _wilson_lower_bound(F.sum("label"), F.count("*"))
    return (
        terms_by_kind.select("label", "kind", F.explode("terms").alias("term"))
        .groupBy("kind", "term")
        .agg(((rate_lower_bound - base_rate) / (1 - base_rate)).alias("lift"))
        .where(F.col("lift") > _MIN_LIFT)
        .orderBy(F.desc("lift"), "kind", "term")
    )


def _check_term_precision(
    terms_by_kind: DataFrame, ranked_terms: list[list[str]]
) -> DataFrame:
    """Group texts by their top-ranked term of each kind and return whether most are toxic."""
    rankings = F.array(
        *(F.split(F.lit(" ".join(terms)), " ") for terms in ranked_terms)
    )
    top_term = F.get(F.array_intersect(rankings[F.col("kind")], "terms"), 0)
    return terms_by_kind.groupBy("kind", top_term).agg(F.avg("label") > 0.5)


def _distinct_stems(words: Column, stem: int | None) -> Column:
    if stem is None:
        return words
    return F.array_distinct(F.transform(words, lambda word: F.substring(word, 1, stem)))


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    z = _Z_SCORE
    margin = z * F.sqrt(successes / trials * (trials - successes) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)


def _normalise_characters(texts: pa.Array) -> Ragged:
    return translate(to_code_points(texts), folded_alphanumeric)
