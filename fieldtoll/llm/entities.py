"""PII entity kinds and their rules for detection, normalization and surrogate generation.

A mention has a `core`, which is replaced, between a prefix (`lead`) and a suffix (`trail`) that are
preserved, such as `password=` or a country code. The core is normalized to an `identity` shared by
all spellings of the entity. One surrogate is generated per identity and then formatted to match
each mention's core.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from fieldtoll.functions.text import matches, regex_replace
from fieldtoll.llm.expressions import let
from fieldtoll.llm.person_names import (
    SURNAME_SUFFIXES,
    GIVEN_NAME_SUFFIXES,
    LETTERS_BY_SCRIPT,
)

# A letter or digit from a space-delimited script, where word boundaries can be detected.
WORD_CHARACTER = r"[\p{L}\p{N}&&[^\u0E00-\u0EFF\u2E80-\uD7FF]]"
WORD_START = f"(?<!{WORD_CHARACTER})"
WORD_END = f"(?!{WORD_CHARACTER})"


@dataclass(frozen=True)
class EntityKind:
    """Detection and replacement rules for one kind of PII.

    `pattern`, `lead` and `trail` are Java regular expressions without capturing groups. The other
    rules are SQL expressions: `identity` references `core`, `surrogate` references `identity` and a
    secret `seed`, and `written` references `core` and `surrogate`. When an entity's format runs out
    of unused values, its `width` increases from 0 and `surrogate` uses a wider valid format.
    """

    name: str
    pattern: str
    surrogate: str
    lead: str = ""
    trail: str = ""
    identity: str = "core"
    written: str = "surrogate"


def _random_int(upper_bound: str, index: str) -> str:
    """Build SQL for a pseudorandom integer in `[0, upper_bound)` from the seed and `index`."""
    return f"int(pmod(xxhash64(seed, {index}), {upper_bound}))"


def _random_char(alphabet: str, index: str) -> str:
    return f"substr({alphabet}, 1 + {_random_int(f'length({alphabet})', index)}, 1)"


def _map_characters(text: str, replacement: str) -> str:
    """Build SQL that maps each character `c` at index `i` of `text` to `replacement`."""
    return f"array_join(transform(split({text}, ''), (c, i) -> {replacement}), '')"


def _scramble(text: str) -> str:
    """Build SQL that randomizes digits and letters, preserving class, script, case and hex format."""
    alphabets = {"[0-9]": digits}
    for script in ("Cyrillic", "Greek"):
        letters = "".join(LETTERS_BY_SCRIPT[script])
        alphabets |= {
            rf"[\p{{Is{script}}}&&\p{{Lu}}]": letters.upper(),
            rf"\p{{Is{script}}}": letters,
        }
    alphabets |= {r"\p{Lu}": ascii_uppercase, r"[\p{L}\p{N}]": ascii_lowercase}
    cases = " ".join(
        f"WHEN {matches('c', pattern)} THEN '{chars}'"
        for pattern, chars in alphabets.items()
    )
    alphabet = f"CASE WHEN hexadecimal AND c > '9' THEN 'abcdef' {cases} ELSE c END"
    scrambled = _map_characters(text, let(_random_char("pool", "i"), pool=alphabet))
    return let(scrambled, hexadecimal=matches(text, r"\A[0-9a-f]{8,}+\z"))


def _pad(text: str, fill_char: str) -> str:
    return f"concat({text}, repeat('{fill_char}', width))"


def _strip_separators(text: str) -> str:
    return regex_replace(text, "[^0-9A-Z]")


# Format the surrogate with the core's separators, appending any extra surrogate characters.
_SURROGATE_WITH_SEPARATORS = "concat({}, substr(surrogate, 1 + length({})))".format(
    _map_characters(
        "core",
        f"if({matches('c', '[0-9A-Z]')},"
        f" substr(surrogate, length({_strip_separators('left(core, i + 1)')}), 1), c)",
    ),
    _strip_separators("core"),
)
_SURROGATE_WITH_ORIGINAL_CASE = _map_characters(
    "surrogate", f"if({matches('substr(core, i + 1, 1)', r'\p{Lu}')}, upper(c), c)"
)


def _card_number_surrogate() -> str:
    """Build SQL for a card number with the same leading network digit and a valid Luhn checksum."""
    luhn_term = "if(i % 2 = 0, int(d) * 2 - if(int(d) > 4, 9, 0), int(d))"
    return let(
        "concat(body, pmod(-aggregate(terms, 0, (total, term) -> total + term), 10))",
        body=f"concat(left(identity, 1), {_scramble('substr(identity, 3)')})",
        terms=f"transform(split(reverse(body), ''), (d, i) -> {luhn_term})",
    )


def _bank_account_surrogate() -> str:
    """Build SQL for an IBAN with the same country code and valid check digits."""
    mod97_step = (
        "(rest, c) -> (rest * if(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97"
    )
    remainder = f"aggregate(split(concat(account, left(identity, 2), '00'), ''), 0, {mod97_step})"
    return let(
        f"concat(left(identity, 2), lpad(98 - {remainder}, 2, '0'), account)",
        account=_scramble("substr(identity, 5)"),
    )


def _ip_address_surrogate() -> str:
    """Build SQL for an IPv4 address with the same digits per octet, unless those run short."""
    octet = (
        f"CASE WHEN width > 0 THEN {_random_int('256', 'i')} WHEN length(n) = 1 THEN {_random_int('10', 'i')}"
        f" WHEN length(n) = 2 THEN 10 + {_random_int('90', 'i')} ELSE 100 + {_random_int('156', 'i')} END"
    )
    return (
        f"array_join(transform(split(identity, '[.]'), (n, i) -> string({octet})), '.')"
    )


def _select_by_script(pairs_by_script: dict[str, tuple[str, str]]) -> str:
    """Build SQL that returns the pair for the identity's Unicode script as an array."""
    cases = " ".join(
        f"WHEN {matches('identity', rf'\p{{Is{script}}}')} THEN array{pair}"
        for script, pair in pairs_by_script.items()
    )
    return f"(CASE {cases} ELSE array{pairs_by_script['Latin']} END)"


def _name(name: str, suffix: str = "''", trail: str = "") -> EntityKind:
    """Create a kind for one word of a name. Surrogates alternate its script's consonants and vowels."""
    letter = _random_char("letters[int(n % 2)]", "n")
    stem = f"array_join(transform(sequence(0, 4 + 2 * width), n -> {letter}), '')"
    return EntityKind(
        name,
        NAME_WORD,
        f"concat({let(stem, letters=_select_by_script(LETTERS_BY_SCRIPT))}, {suffix})",
        trail=trail,
        identity="lower(core)",
        written="if(core = upper(core), upper(surrogate), initcap(surrogate))",
    )


def _make_number_kind(
    name: str, pattern: str, surrogate: str, lead: str = ""
) -> EntityKind:
    return EntityKind(
        name,
        pattern,
        surrogate,
        lead,
        identity=_strip_separators("core"),
        written=_SURROGATE_WITH_SEPARATORS,
    )


_SECRET_LABEL = r"""(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)["']? {0,3}[=:] {0,3}"""
# An unquoted value after a colon must contain a digit; otherwise it is likely an ordinary word.
_SECRET_VALUE = (
    r"""(?:["'][^\s"']{6,}+|(?:(?<==)|(?=[^\s"']{0,64}\d))[^\s"',;&]{5,}[\w=!])"""
)
_KEY_PREFIX = r"AKIA|ASIA|AIza|gh[pousr]_|sk-|xox[abp]-"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"(?::\p{XDigit}{1,4})"
# Digit groups could also be years, so require either a card network prefix or this label.
_CARD_LABEL = r"(?i:card(?: number| no\.?)?:? {1,3})"
_CARD_GROUPS = r"(?:[ -]?\d{4}){3}"

# If several patterns match at the same position, the first takes precedence. Check digits are not
# validated, because a mistyped number still leaks the real one.
PATTERN_KINDS = (
    EntityKind(
        "secret",
        _SECRET_LABEL + _SECRET_VALUE,
        _scramble(_pad("identity", "a")),
        lead=_SECRET_LABEL + """["']?""",
    ),
    EntityKind(
        "email",
        rf"{WORD_CHARACTER}[{WORD_CHARACTER}._%+-]{{0,63}}+@(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}"
        rf"[\p{{L}}&&{WORD_CHARACTER}]{{2,24}}",
        let(
            f"concat({_scramble('left(address, length(address) - length(top))')}, top)",
            address="concat(repeat('a', width), identity)",
            top="substring_index(identity, '.', -1)",
        ),
        identity="lower(core)",
        written=_SURROGATE_WITH_ORIGINAL_CASE,
    ),
    EntityKind(
        "access_key",
        rf"(?:{_KEY_PREFIX})[\w-]{{16,}}+",
        _scramble(_pad("identity", "A")),
        lead=_KEY_PREFIX,
    ),
    _make_number_kind(
        "bank_account",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?",
        _bank_account_surrogate(),
    ),
    _make_number_kind(
        "card",
        rf"{_CARD_LABEL}\d{{4}}{_CARD_GROUPS}|(?:[3-6]\d|2[2-7])\d\d{_CARD_GROUPS}|\d{{16}}"
        r"|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
        _card_number_surrogate(),
        lead=_CARD_LABEL,
    ),
    _make_number_kind("social_security", r"\d{3}-\d\d-\d{4}", _scramble("identity")),
    EntityKind(
        "ip_address",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        _ip_address_surrogate(),
    ),
    EntityKind(
        "ipv6_address",
        r"(?=\p{XDigit}{4}:)(?=[a-fA-F:]{0,38}\d)\p{XDigit}{4}"
        rf"(?:{_HEXTET}{{7}}|{_HEXTET}{{0,6}}:(?:{_HEXTET}{{1,6}}|:))",
        _map_characters(
            "identity", f"if(c = ':', c, {_random_char(repr(digits + 'abcdef'), 'i')})"
        ),
        lead=".",
        identity="lower(core)",
        written="if(core = lower(core), surrogate, upper(surrogate))",
    ),
    _make_number_kind(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-]|(?<!\d )[2-9]\d\d (?=[2-9]))\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}",
        f"concat(2 + {_random_int('8', '-1')}, {_scramble(_pad('substr(identity, 2)', '0'))})",
        lead=r"\+\d{1,3}(?!\d)|\+[17]|\+\d\d",
    ),
)

# Name kinds match single words, and only in documents where the word appears as part of a name.
NAME_WORD = r"(?:Mc|Mac|O')?\p{Lu}(?:\p{Ll}{1,30}+|\p{Lu}{1,30}+)"
GIVEN_NAME = _name("given_name")
FEMALE_NAME = _name("female_name", f"{_select_by_script(GIVEN_NAME_SUFFIXES)}[0]")
MALE_NAME = _name("male_name", f"{_select_by_script(GIVEN_NAME_SUFFIXES)}[1]")
FAMILY_NAME = _name(
    "family_name", trail=rf"(?<=\p{{L}}{{3}})(?iu:{'|'.join(SURNAME_SUFFIXES)})"
)
ENTITY_KINDS = (*PATTERN_KINDS, GIVEN_NAME, FEMALE_NAME, MALE_NAME, FAMILY_NAME)
