"""English stop words and a Porter stemmer implemented as a chain of regex replacements.

The rules follow M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from presslake.functions.columns import ColumnOrName, as_column

# Function words that carry no topical meaning.
STOP_WORDS = frozenset("""
    a about after all also an and any are as at be because been before but by can could did do
    does for from had has have he her his how i if in into is it its more most no not of on only
    or other our out over s she so some such t than that the their them then there these they
    this those to under up was we were what when where which while who why will with would you
    """.split())

# A y that acts as a consonant is marked as Y while the rules run.
_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy]"
# Possessive quantifiers limit backtracking, keeping match time linear in the word length.
_HAS_VOWEL = f"{_CONSONANT}*+{_VOWEL}.*"
_MEASURE_1 = f"{_CONSONANT}*+{_VOWEL}++{_CONSONANT}.*"
_MEASURE_2 = f"{_CONSONANT}*+{_VOWEL}++{_CONSONANT}++{_VOWEL}++{_CONSONANT}.*"
_SHORT_STEM = f"{_CONSONANT}+{_VOWEL}[^aeiouywxY]"

# Suffix replacements for steps 2 and 3, followed by the suffixes removed in step 4.
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
_LIGHT_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_RESIDUAL_SUFFIXES = "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|(?<=[st])ion|ou|ism|ate|iti|ous|ive|ize"


def stem(word: ColumnOrName) -> Column:
    """Stem a word of 3 or more lowercase English letters; return other values unchanged."""
    stemmed = word = as_column(word)
    for pattern, replacement in _build_stemming_rules():
        stemmed = regexp_replace(stemmed, pattern, replacement)
    return when(word.rlike("^[a-z]{3,}$"), stemmed).otherwise(word)


def _build_stemming_rules() -> list[tuple[str, str]]:
    # A matching rule appends a # marker, which stops other rules in the same step from matching.
    clear_marker = ("#", "")
    return [
        (f"(^|{_VOWEL})y", "$1Y"),
        ("(?<=ss|i)es$|(?<!s)s$", ""),
        (f"^(?!.*eed$)({_HAS_VOWEL})(ed|ing)$", "$1#"),
        (f"^({_MEASURE_1})eed$", "$1ee"),
        (f"(at|bl|iz|^{_SHORT_STEM})#", "$1e"),
        (r"([^aeiouylsz])\1#", "$1"),
        clear_marker,
        (f"^({_HAS_VOWEL})[yY]$", "$1i"),
        *[
            (f"^({_MEASURE_1}){old}$", f"$1{new}#")
            for old, new in _DOUBLE_SUFFIXES.items()
        ],
        clear_marker,
        *[
            (f"^({_MEASURE_1}){old}$", f"$1{new}#")
            for old, new in _LIGHT_SUFFIXES.items()
        ],
        clear_marker,
        (f"({_RESIDUAL_SUFFIXES})$", "#$1"),
        (f"^({_MEASURE_2})#.*", "$1"),
        clear_marker,
        (f"^(?!{_SHORT_STEM}e$)({_MEASURE_1})e$", "$1"),
        (f"^({_MEASURE_2})(?<=l)l$", "$1"),
        ("Y", "y"),
    ]
