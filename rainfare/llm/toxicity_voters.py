"""Lexicon and regex toxicity voters (labelling functions). Each votes for one label or abstains."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rainfare.llm.lexicons import MinedLexicon, Terms, build_word_lexicon

# Common abusive words, grouped by category and language.
ABUSIVE_WORDS = {
    "insults": "idiot idiots moron morons imbecile stupid dumb fool loser losers jerk clown",
    "contempt": "scum trash garbage filth vermin worthless pathetic disgusting subhuman",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch crap wanker",
    "german_abuse": "arschloch dummkopf trottel abschaum mistkerl vollidiot scheiße",
    "french_abuse": "connard connasse crétin abruti salaud ordure imbécile merde",
    "spanish_abuse": "idiota estúpido imbécil gilipollas cabrón escoria pendejo mierda",
}
COURTEOUS_WORDS = "please thanks thank welcome kindly danke bitte merci gracias"

# Regexes for phrases and writing styles associated with abuse.
PATTERNS = {
    "name_calling": r"(?i)you(?:'re| are) (?:such an?|nothing but|a complete|an utter|a total) ",
    "dismissal": r"(?i)shut up|go to hell|get lost|nobody likes you",
    "threat": r"(?i)(?:kill|hang) yourself|(?:will|'ll|gonna) (?:kill|hurt|beat) you",
    "masked_profanity": r"(?i)f[*@#]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole",
    "shouting": r"[A-Z]{4,}!{2,}",
}

WEAK_EVIDENCE, STRONG_EVIDENCE = 7, 14
_WORDS_PER_MATCH_THRESHOLD = 250
_MEASURES = ("present", "dense", "varied")

VOTERS = (
    dict.fromkeys([*ABUSIVE_WORDS, *PATTERNS], 1)
    | {
        f"{tier}_terms_{measure}": 1
        for tier in ("strong", "weak")
        for measure in _MEASURES
    }
    | dict.fromkeys(["courteous", "no_listed_word"], 0)
)
"""Maps each voter to the label it votes for (1 = toxic, 0 = non-toxic)."""


@dataclass(frozen=True)
class VoterEnsemble:
    """Combines the static voters with voters based on a lexicon mined from labelled texts."""

    mined: MinedLexicon

    def vote(self, texts: pa.Array, terms: Terms) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per ``VOTERS`` entry."""

        def count_per_text(text_ids: np.ndarray) -> np.ndarray:
            return np.bincount(text_ids, minlength=len(texts))

        word_lists = {**ABUSIVE_WORDS, "courteous": COURTEOUS_WORDS}
        categories, words = zip(
            *[(name, word) for name in word_lists for word in word_lists[name].split()]
        )
        static_matches = terms.matches(build_word_lexicon(words))
        match_categories = np.array(categories)[static_matches.entries]
        votes = {
            name: count_per_text(static_matches.owners[match_categories == name]) > 0
            for name in word_lists
        }

        mined_matches = terms.matches(self.mined.terms)
        is_strong = self.mined.evidence[mined_matches.entries] >= STRONG_EVIDENCE
        for tier, tier_mask in (("strong", is_strong), ("weak", ~is_strong)):
            match_counts = count_per_text(mined_matches.owners[tier_mask])
            distinct_counts = count_per_text(
                np.unique(
                    mined_matches.owners[tier_mask] << 32
                    | mined_matches.words[tier_mask]
                )
                >> 32
            )
            is_dense = match_counts > 1 + terms.counts // _WORDS_PER_MATCH_THRESHOLD
            for measure, vote_mask in zip(
                _MEASURES, (match_counts > 0, is_dense, distinct_counts > 1)
            ):
                votes[f"{tier}_terms_{measure}"] = vote_mask

        abuse_votes = [votes[name] for name in (*ABUSIVE_WORDS, "strong_terms_present")]
        votes["no_listed_word"] = ~np.any(abuse_votes, axis=0)
        for name, pattern in PATTERNS.items():
            votes[name] = pc.match_substring_regex(texts, pattern).to_numpy(
                zero_copy_only=False
            )
        return np.stack([votes[name] for name in VOTERS], axis=1)
