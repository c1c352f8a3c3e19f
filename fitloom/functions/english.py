"""Rule-based English sentence splitting, Treebank tokenisation, part-of-speech tagging and lemmatisation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.sql import text_literal

# Abbreviations whose trailing period is not a sentence boundary.
ABBREVIATIONS = "approx dept dr e.g etc i.e jr mr mrs ms prof sr st tel vs".split()

# Closed-class words. A determiner indicates that a noun follows; a subject or auxiliary indicates a verb.
DETERMINERS = "a an another any each every his its my no our some the their these those your".split()
PREPOSITIONS = "about after at before by for from in into of off on over under until with without".split()
SUBJECTS = "he i she they we who you".split()
AUXILIARIES = (
    "ca can could may might must n't shall should to will wo would 'd 'll".split()
)

# Object and possessive pronouns, keyed by lemma.
PRONOUN_FORMS = {
    "i": "me my mine",
    "he": "him his",
    "she": "her hers",
    "we": "us our ours",
    "they": "them their",
}

# Irregular inflections, keyed by lemma.
IRREGULAR_VERBS = {
    "be": "am is are was were been being",
    "become": "became",
    "begin": "began begun",
    "bend": "bent",
    "bite": "bitten",
    "blow": "blew blown",
    "break": "broke broken",
    "bring": "brought",
    "build": "built",
    "buy": "bought",
    "catch": "caught",
    "choose": "chose chosen",
    "come": "came",
    "deal": "dealt",
    "dig": "dug",
    "do": "does did done doing",
    "draw": "drew drawn",
    "drink": "drank drunk",
    "drive": "drove driven",
    "eat": "ate eaten",
    "fall": "fell fallen",
    "feed": "fed",
    "feel": "felt",
    "fight": "fought",
    "find": "found",
    "flee": "fled",
    "fly": "flew flown",
    "forget": "forgot forgotten",
    "forgive": "forgave forgiven",
    "freeze": "froze frozen",
    "get": "got gotten",
    "give": "gave given",
    "go": "goes went gone going",
    "grow": "grew grown",
    "hang": "hung",
    "have": "has had having",
    "hear": "heard",
    "hide": "hid hidden",
    "hold": "held",
    "keep": "kept",
    "know": "knew known",
    "lay": "laid",
    "lead": "led",
    "leave": "left",
    "lend": "lent",
    "light": "lit",
    "lose": "lost",
    "make": "made",
    "mean": "meant",
    "meet": "met",
    "pay": "paid",
    "ride": "rode ridden",
    "ring": "rang rung",
    "rise": "risen",
    "run": "ran",
    "say": "said",
    "see": "saw seen",
    "seek": "sought",
    "sell": "sold",
    "send": "sent",
    "shake": "shook shaken",
    "show": "shown",
    "sing": "sang sung",
    "sink": "sank sunk",
    "sit": "sat",
    "sleep": "slept",
    "speak": "spoke spoken",
    "spend": "spent",
    "stand": "stood",
    "steal": "stole stolen",
    "stick": "stuck",
    "strike": "struck",
    "sweep": "swept",
    "swim": "swam swum",
    "take": "took taken",
    "teach": "taught",
    "tear": "tore torn",
    "tell": "told",
    "think": "thought",
    "throw": "threw thrown",
    "understand": "understood",
    "use": "used using",
    "wake": "woke woken",
    "wear": "wore worn",
    "win": "won",
    "write": "wrote written",
}
IRREGULAR_NOUNS = {
    "child": "children",
    "foot": "feet",
    "gas": "gases",
    "goose": "geese",
    "man": "men",
    "mouse": "mice",
    "ox": "oxen",
    "person": "people",
    "quiz": "quizzes",
    "tooth": "teeth",
    "woman": "women",
}
IRREGULAR_ADJECTIVES = {"bad": "worse worst", "good": "better best"}
# Auxiliary stems produced by splitting a contraction, as in "ca n't".
CONTRACTED_AUXILIARIES = {"can": "ca", "will": "wo"}

# Words that look inflected but are already lemmas.
UNINFLECTED = """always anything ceiling downstairs during evening everything hundred lens morning news nothing
    perhaps series something sometimes species towards upstairs""".split()

# Exceptions to the regular suffix rules.
_PAST_OF_EE = "(?:agre|decre|fre|guarante|refere)ed$"
_PLURAL_OF_FE = "(?:kni|^li|wi)ves$"
_PLURAL_OF_F = "(?:cal|^el|hal|^lea|loa|scar|sel|shel|thie|wol)ves$"
_PLURAL_OF_OE = "(?:can|^f|^h|sh|^t|^w)oes$"
_PLURAL_OF_US = "(?:^b|oc|rc|n|p|ir|or|t)uses$"

# Context labels derived from adjacent tokens, used for part-of-speech tagging.
CONTEXTS = ("plain", "after_determiner", "after_subject", "in_comparison")


def _regex_alternation(words: Iterable[str]) -> str:
    return "|".join(word.replace(".", r"\.") for word in words)


_ABBREVIATION = rf"(?i:{_regex_alternation(ABBREVIATIONS)})\."
_CLITIC = r"(?i:n't|'(?:s|m|d|ll|re|ve))(?![\p{L}\p{N}])"
_SENTENCE_BREAK = (
    r"(?=\s)(?:(?<=[.!?…])|(?<=[.!?…][\"')\]”’]))"
    rf"(?<!(?<![\p{{L}}\p{{N}}])(?:{_ABBREVIATION}|[A-HJ-Z]\.))\s+"
    r"|(?<=[。！？])(?![。！？])\s*"
)
# Alternatives are tried in order. The first is only a fast path for the most common case.
_TOKEN = "|".join(
    (
        r"[A-Za-z]++(?= )(?<!(?i:not|na|ta))",
        r"(?:https?://|www\.)\S*[\p{L}\p{N}/]",
        r"[\w.+-]{1,64}+@[\w-]++(?:\.[\w-]++)++",
        _ABBREVIATION,
        r"\p{N}++(?:[.,:]\p{N}++)++",
        r"(?i:can(?=not\b)|gon(?=na\b)|wan(?=na\b)|got(?=ta\b))",
        r"\p{L}+(?=(?i:n't)(?![\p{L}\p{N}]))",
        _CLITIC,
        r"[\p{L}\p{M}\p{N}]++(?:-[\p{L}\p{M}\p{N}]++)*+",
        r"\.{2,}+|-{2,}+|[!?]++",
        r"[^\s\p{Z}]",
    )
)


def sentences(text: Column | str) -> Column:
    """Split text into sentences at terminal punctuation, except after an abbreviation or an initial."""
    segments = F.transform(
        F.split(text, _SENTENCE_BREAK), lambda segment: F.trim(segment)
    )
    return F.filter(segments, lambda segment: segment.rlike(r"\S"))


def treebank_tokens(sentence: Column | str) -> Column:
    """Tokenise a sentence in Penn Treebank style: punctuation is split off and ``don't`` becomes ``do``, ``n't``.

    URLs, email addresses, numbers such as ``3.50`` and hyphenated words remain single tokens.
    """
    return F.regexp_extract_all(
        F.replace(sentence, F.lit("’"), F.lit("'")), F.lit(f"(?! )(?:{_TOKEN})"), 0
    )


def is_term(token: Column) -> Column:
    """Return whether a token qualifies as a feature: alphanumeric and at least two characters long."""
    return token.rlike(r"\A[\p{L}\p{Nd}]{2,}\z")


def _sql_in_predicate(column: str, words: Iterable[str]) -> str:
    return f"{column} IN ({', '.join(map(text_literal, words))})"


def _inflected_forms(forms_by_lemma: dict[str, str]) -> list[str]:
    return " ".join(forms_by_lemma.values()).split()


def is_irregular_form(word: str) -> Column:
    """Return whether a lowercase word is an inflection of an irregular verb, such as ``hid``."""
    return F.expr(_sql_in_predicate(word, _inflected_forms(IRREGULAR_VERBS)))


def word_context(word: str, prev_word: str, next_word: str) -> Column:
    """Assign one of the ``CONTEXTS`` to a lowercase word based on the adjacent words in its sentence."""
    return F.expr(f"""CASE
        WHEN {next_word} = 'than' AND {word} LIKE '%___er' OR {prev_word} = 'the' AND {word} LIKE '%___est'
            THEN 'in_comparison'
        WHEN {_sql_in_predicate(prev_word, DETERMINERS)} THEN 'after_determiner'
        WHEN {_sql_in_predicate(prev_word, [*SUBJECTS, *AUXILIARIES])} THEN 'after_subject'
        ELSE 'plain' END""")


def word_class(word: str, context: str) -> Column:
    """Heuristically tag a lowercase word's part of speech using word lists, its ``word_context`` and its suffix.

    The result is ``number``, ``function``, ``verb``, ``noun``, ``adjective`` or ``adverb``.
    """
    function_words = [
        *DETERMINERS,
        *PREPOSITIONS,
        *SUBJECTS,
        *AUXILIARIES,
        *_inflected_forms(PRONOUN_FORMS),
    ]
    return F.expr(f"""CASE
        WHEN {word} RLIKE '[0-9]' THEN 'number'
        WHEN {_sql_in_predicate(word, function_words)} THEN 'function'
        WHEN {_sql_in_predicate(word, UNINFLECTED)} THEN 'noun'
        WHEN {context} = 'in_comparison' OR {_sql_in_predicate(word, _inflected_forms(IRREGULAR_ADJECTIVES))} THEN 'adjective'
        WHEN {context} = 'after_determiner' AND {word} NOT LIKE '%ed' THEN 'noun'
        WHEN {context} = 'after_subject' OR {_sql_in_predicate(word, _inflected_forms(IRREGULAR_VERBS))}
            OR {word} RLIKE '^[^aeiouy]*+[aeiouy].*(?:ing|(?<!e)ed)$|{_PAST_OF_EE}' THEN 'verb'
        WHEN {word} LIKE '%___ly' THEN 'adverb'
        ELSE 'noun' END""")


def lemma_candidates(word: str, pos_tag: str) -> Column:
    """Return candidate lemmas for a lowercase word with part of speech ``pos_tag``, most likely first.

    Suffix rules cannot distinguish ``hoping`` from ``helping``, so stems are returned with and without a
    final ``e``. Likewise, ``pizzas`` and ``christmas`` match the same rule, so such words are listed unchanged first.
    """

    def irregular_rules(forms_by_lemma: dict[str, str]) -> str:
        return " ".join(
            f"WHEN {_sql_in_predicate(word, forms.split())} THEN array({text_literal(lemma)})"
            for lemma, forms in forms_by_lemma.items()
        )

    def suffix_rule(pattern: str, suffix: str, *replacements: str) -> str:
        candidates = (
            f"regexp_replace({word}, '(?:{suffix})$', '{replacement}')"
            for replacement in replacements
        )
        return f"WHEN {word} RLIKE '{pattern}' THEN array({', '.join(candidates)})"

    plural_rules = f"""
        {suffix_rule("..ies$", "ies", "y", "ie")}
        {suffix_rule(_PLURAL_OF_OE, "s", "")}
        {suffix_rule(f"(?:ss|sh|ch|x|zz|o)es$|{_PLURAL_OF_US}", "es", "", "e")}
        {suffix_rule("..[ao]s$", "s", "s", "")}
        {suffix_rule("..[^isu]s$", "s", "")}"""
    noun_rules = f"""{irregular_rules(IRREGULAR_NOUNS)} {suffix_rule(_PLURAL_OF_FE, "ves", "fe")} {suffix_rule(_PLURAL_OF_F, "ves", "f")}"""
    verb_rules = f"""{irregular_rules(IRREGULAR_VERBS)} {suffix_rule(_PAST_OF_EE, "d", "")}
        {suffix_rule("^(?:d|l|t|unt|v)(?:ied|ying)$", "ied|ying", "ie")}"""

    def stemming_rule(suffix: str) -> str:
        stem = f"regexp_replace({word}, '(?:{suffix})$', '')"
        short_stem = f"regexp_replace({stem}, '.$', '')"
        return rf"""WHEN {word} RLIKE '^[^aeiouy]*+[aeiouy].*(?:{suffix})$' THEN CASE
            WHEN {stem} RLIKE '..i$' AND {word} NOT LIKE '%ing' THEN array(concat({short_stem}, 'y'), concat({stem}, 'e'))
            WHEN {stem} RLIKE r'..([bdgmnprt])\1$|^[^aeiou]*+[aeiou].+ell$' THEN array({short_stem}, {stem})
            WHEN {stem} RLIKE '(?:[cuv]|[^aeiou]at|[bcdgpt]l|[^z]z|[^s]s|[dr]g)$|^[^aeiou]*[aeiou][^aeiouwxy]$'
                THEN array(concat({stem}, 'e'), {stem})
            ELSE array({stem}, concat({stem}, 'e')) END"""

    unchanged = f"array({word})"
    return F.expr(f"""CASE
        WHEN {_sql_in_predicate(word, UNINFLECTED)} THEN {unchanged}
        WHEN {pos_tag} = 'function' THEN CASE {irregular_rules(PRONOUN_FORMS | CONTRACTED_AUXILIARIES)} ELSE {unchanged} END
        WHEN {pos_tag} = 'noun' THEN CASE {noun_rules} {plural_rules} ELSE {unchanged} END
        WHEN {pos_tag} = 'verb' THEN CASE {verb_rules} {stemming_rule("ing|(?<!e)ed")} {plural_rules} ELSE {unchanged} END
        WHEN {pos_tag} = 'adjective' THEN CASE {irregular_rules(IRREGULAR_ADJECTIVES)} {stemming_rule("er|est")} ELSE {unchanged} END
        ELSE {unchanged} END""")
