"""PII entity types, with their detection patterns and format-preserving surrogate generators.

A mention consists of a preserved ``head``, such as a country code, and a ``body`` that is replaced.
The *original* is the normalised body: lower-cased and, for numbers, stripped of punctuation, so all
formatting variants of an entity match. All functions here build column expressions.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    repeat,
    reverse,
    rpad,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from staylens.llm.columns import let
from staylens.llm.names import (
    GENDERED_ENDINGS,
    SCRIPTS,
    STREET_SUFFIXES,
    TITLES,
    given_name_pools,
)

ALPHANUMERIC = r"[\p{L}\p{N}]"
WORD_START = f"(?<!{ALPHANUMERIC})"
WORD_END = f"(?!{ALPHANUMERIC})"

_NUMBER_START = r"(?=[\d+(])(?<!\d\.)"
_NUMBER_END = rf"{WORD_END}(?!\.\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_BYTE = "[0-9A-Fa-f]{2}"
_CAPITALISED_WORD = r"\p{Lu}\p{L}++"
_NAME = rf"(?:\p{{Lu}}(?:\. |['’]))?{_CAPITALISED_WORD}"
_TITLE = f"(?:{'|'.join(TITLES.split())})"
_GIVEN_NAME = f"(?:{'|'.join(name for pool in given_name_pools() for name in pool)})"

# Matches the start of every person mention and is much cheaper than the full pattern.
PERSON_PREFILTER_PATTERN = r"\p{Lu}\p{Ll}++\.? \p{Lu}"

# Up to three capitalised words after a title or starting with a known given name (group 1).
PERSON_PATTERN = (
    rf"(?={PERSON_PREFILTER_PATTERN}){WORD_START}(?:(?:{_TITLE}\.? ){{1,3}}+|(?={_GIVEN_NAME} {_NAME}))"
    rf"({_NAME}(?:[ -](?!{_TITLE}{WORD_END}){_NAME}){{0,2}}){WORD_END}"
)

# Replacement alphabet per character class. Other characters, such as punctuation, are preserved.
_CODE_CLASSES = {
    r"\p{N}": string.digits,
    "[a-f]": "abcdef",
    r"\p{L}": string.ascii_lowercase[6:],
}
_WORD_CLASSES = {
    r"\p{N}": string.digits,
    **{f"[{script.vowels}]": script.vowels for script in SCRIPTS},
    **{rf"\p{{Is{script.name}}}": script.consonants for script in SCRIPTS},
    r"\p{L}": SCRIPTS[0].consonants,
}
# Allowed digits for each placeholder in a number template.
_DIGIT_CLASSES = {
    "0": string.digits,
    "p": "123456789",
    "n": "23456789",
    "a": "01234578",
}

KeyedHash = Callable[[Column], Column]


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _scramble(template: Column, seed: Column, char_classes: dict[str, str]) -> Column:
    """Replace each character with one from its class, chosen by hashing the seed and position."""

    def replace_char(char: Column, position: Column, bound_seed: Column) -> Column:
        alphabet = coalesce(
            *(
                when(char.rlike(pattern), letters)
                for pattern, letters in char_classes.items()
            ),
            char,
        )
        index = pmod(xxhash64(bound_seed, position), length(alphabet)).cast("int")
        return substring(alphabet, index + 1, 1)

    def replace_all(bound_seed: Column) -> Column:
        return transform(
            _split_characters(template), lambda c, i: replace_char(c, i, bound_seed)
        )

    return array_join(let(seed, replace_all), "")


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn checksum, which is 0 for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    weighted = transform(_split_characters(reverse(digits)), weight_digit)
    return aggregate(weighted, lit(0), lambda acc, x: acc + x) % 10


def _mod97_checksum(code: Column) -> Column:
    """Compute the ISO 7064 mod-97 checksum used by IBANs; letters map to 10 through 35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    return aggregate(_split_characters(code), lit(0), update_remainder)


def _generate_code(original: Column, keyed: KeyedHash, growth: int) -> Column:
    return _scramble(
        concat(original, lit("0" * growth)), keyed(original), _CODE_CLASSES
    )


def _generate_card_number(original: Column, keyed: KeyedHash, growth: int) -> Column:
    """Generate a card number with the same network digit and Luhn validity as the original."""
    template = repeat(lit("0"), length(original) - 2 + growth)
    account = _scramble(template, keyed(original), _CODE_CLASSES)

    def with_check_digit(digits: Column) -> Column:
        delta = luhn_remainder(original) - luhn_remainder(concat(digits, lit("0")))
        return concat(digits, pmod(delta, lit(10)).cast("string"))

    return let(concat(left(original, lit(1)), account), with_check_digit)


def _generate_iban(original: Column, keyed: KeyedHash, growth: int) -> Column:
    """Generate an IBAN body, adjusting the check digits to match the original's validity.

    In the checksum, the account is followed by six digits for the country code and check digits.
    """
    check_digits = left(original, lit(2)).cast("int")
    account = substr(original, lit(3))

    def with_check_digits(new_account: Column) -> Column:
        delta = (_mod97_checksum(account) - _mod97_checksum(new_account)) * 10**6
        return format_string(
            "%02d%s", pmod(check_digits - 2 + delta, lit(97)) + 2, new_account
        )

    return let(_generate_code(account, keyed, growth), with_check_digits)


def _generate_ssn(original: Column, keyed: KeyedHash, _growth: int) -> Column:
    """Generate a valid SSN: no part is all zeros, and the area is below 900 and not 666."""
    return _scramble(lit("a0p0p000p"), keyed(original), _DIGIT_CLASSES)


def _generate_phone(original: Column, keyed: KeyedHash, growth: int) -> Column:
    """Generate a valid phone number: neither area code nor exchange starts with 0 or 1."""
    template = rpad(lit("n00n"), length(original) + growth, "0")
    return _scramble(template, keyed(original), _DIGIT_CLASSES)


def _generate_ipv4(original: Column, keyed: KeyedHash, _growth: int) -> Column:
    """Generate a unicast address whose last octet is neither 0 nor 255."""
    octets = (
        pmod(xxhash64(keyed(original), lit(position)), lit(num_values)) + minimum
        for position, (minimum, num_values) in enumerate(
            [(1, 223), (0, 256), (0, 256), (1, 254)]
        )
    )
    return concat_ws(".", *octets)


def _generate_email(original: Column, keyed: KeyedHash, growth: int) -> Column:
    """Generate an email address, preserving the TLD and mapping each domain consistently."""
    local_part, domain, tld = (
        regexp_extract(original, r"(.*)(@.*\.)(.*)", n) for n in (1, 2, 3)
    )
    local_part = concat(local_part, lit("0" * growth))
    return concat(
        _scramble(local_part, keyed(original), _WORD_CLASSES),
        _scramble(domain, keyed(domain), _WORD_CLASSES),
        tld,
    )


def _generate_street_address(original: Column, keyed: KeyedHash, growth: int) -> Column:
    """Generate an address with no leading 0 in the house number, mapping streets consistently."""
    number, street = (regexp_extract(original, r"(\d*)(.*)", group) for group in (1, 2))
    template = rpad(lit("p"), length(number) + growth, "0")
    return concat(
        _scramble(template, keyed(original), _DIGIT_CLASSES),
        _scramble(street, keyed(street), _WORD_CLASSES),
    )


def _generate_name(original: Column, keyed: KeyedHash, growth: int) -> Column:
    """Generate a name from syllables in the same script, preserving any gendered suffix.

    Only the stem is hashed, so gendered forms of a surname share one surrogate stem.
    """
    pattern = f"^(.{{3,}}?|.*)({'|'.join(GENDERED_ENDINGS.split())}|)$"
    stem, suffix = (regexp_extract(original, pattern, group) for group in (1, 2))
    syllable = coalesce(
        *(
            when(
                stem.rlike(rf"^\p{{Is{script.name}}}"),
                script.consonants[0] + script.vowels[0],
            )
            for script in SCRIPTS
        ),
        lit("ba"),
    )
    template = rpad(lit(""), length(stem) + growth, syllable)
    return concat(_scramble(template, keyed(stem), _WORD_CLASSES), suffix)


@dataclass(frozen=True)
class EntityType:
    """A PII entity type. Its patterns are Java regexes without capturing groups.

    ``draw(original, keyed, growth)`` generates a candidate surrogate, ``growth`` characters longer
    where possible. Only the body's ``significant`` characters form the original and are replaced.
    """

    name: str
    body: str
    draw: Callable[[Column, KeyedHash, int], Column] = _generate_code
    head: str = ""
    before: str = _NUMBER_START
    after: str = _NUMBER_END
    significant: str = ALPHANUMERIC

    @property
    def in_text(self) -> str:
        """The pattern that finds mentions in text, assuming no letter or digit precedes them."""
        return f"{self.before}(?:{self.head})(?:{self.body}){self.after}"

    @property
    def whole(self) -> str:
        """The anchored pattern that captures a mention's head and body."""
        return f"^({self.head})({self.body})$"


# If several types match at the same position, the first one listed takes precedence.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,8}\p{L}{2,}+",
        _generate_email,
        before="(?<![._%+-])",
        after="",
        significant=".",
    ),
    EntityType(
        "password",
        r"""[^\s"']{6,}+""",
        head="[A-Za-z0-9]{0,32}?(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"
        r"""["']? {0,3}(?:=|:(?= {0,3}[^\s\d]{0,64}+\d)) {0,3}["']?(?=[^\s"']{0,5}[\p{L}\p{N}])""",
        before=r"""(?=[\w-]{3,44}+["']? {0,3}+[:=])""",
        after="",
    ),
    EntityType(
        "access_key",
        r"(?<=IA)[A-Z0-9]{16}|(?<!IA)(?=[A-Za-z_-]{0,64}+\d)[A-Za-z0-9_-]{20,}+",
        head="AKIA|gh[opsu]_|sk-|xox[bp]-",
        before="(?=[Agsx])",
        after=WORD_END,
    ),
    EntityType(
        "url_password",
        rf"(?=[^\s/@]{{0,8}}{ALPHANUMERIC})[^\s/?#@]{{1,256}}+",
        head=r"[a-z][a-z0-9]{1,15}+://[^\s:/?#@]{0,64}+:",
        before="",
        after="(?=@)",
    ),
    EntityType(
        "web_token",
        r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
        head="eyJ",
        before="(?=eyJ)(?<![_-])",
        after="",
    ),
    EntityType(
        "private_key",
        r"(?=[\s\\rn]{0,80}+[A-Za-z0-9])[A-Za-z0-9+/=\s\\]{32,}+",
        head="BEGIN [A-Z ]{0,16}PRIVATE KEY-----",
        before="",
        after="(?=-----END)",
        # Preserve the escaped newlines of keys embedded in JSON.
        significant=rf"(?<!\\){ALPHANUMERIC}",
    ),
    EntityType(
        "iban",
        r"\d\d(?: ?[A-Z0-9]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
        _generate_iban,
        head="[A-Z]{2}",
        before="",
    ),
    EntityType(
        "ipv4", rf"(?:{_OCTET}\.){{3}}{_OCTET}", _generate_ipv4, significant="."
    ),
    EntityType(
        "ipv6",
        rf"(?=[A-Fa-f:]{{0,38}}+\d)(?:(?:{_HEXTET}:){{7}}{_HEXTET}"
        rf"|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})",
        before=f"(?={_HEXTET}:)",
    ),
    EntityType(
        "mac_address",
        f"(?:{_BYTE}:){{2}}{_BYTE}",
        head=f"(?:{_BYTE}:){{3}}",
        before=rf"(?={_BYTE}:)(?=[A-Fa-f:]{{0,16}}+\d)(?<!\b{_BYTE}:)",
        after=f"{WORD_END}(?!:{_BYTE})",
    ),
    EntityType(
        "street_address",
        rf"\d{{1,5}}+(?: {_CAPITALISED_WORD}){{1,3}}?",
        _generate_street_address,
        after=f"(?= (?:{'|'.join(STREET_SUFFIXES.split())}){WORD_END})",
    ),
    EntityType(
        "card",
        r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{14,19}+",
        _generate_card_number,
    ),
    EntityType("ssn", r"\d{3}-\d\d-\d{4}", _generate_ssn),
    EntityType(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|(?<=\+\d{1,3}[ .-]?)(?=(?:[ .()-]{0,2}\d){7})"
        r"(?:\(\d{1,4}\) ?)?\d{1,12}+(?:[ .-]\d{2,8}+(?!\d)){0,4}",
        _generate_phone,
        head=r"(?:\+(?:\d{1,3}[ .-]|[17]|\d\d))?",
    ),
)

MENTION_PATTERN = (
    f"{WORD_START}(?:{'|'.join(entity_type.in_text for entity_type in ENTITY_TYPES)})"
)

# Names are replaced word by word, in the texts where ``PERSON_PATTERN`` matched them.
NAME = EntityType("name", _CAPITALISED_WORD, _generate_name, significant=".")

# Types for classifying an extracted mention. The last is a fallback for context-dependent matches.
ALL_ENTITY_TYPES = (*ENTITY_TYPES, NAME, EntityType("other", "(?s:.*)"))


def has_mention(text: Column) -> Column:
    """Check for ``MENTION_PATTERN`` or ``PERSON_PATTERN``. Cheap prefilters rule out most texts."""
    may_have_entity = (
        text.rlike("[0123456789@=]") | text.contains("AKIA") | text.contains("eyJ")
    )
    has_person = text.rlike(PERSON_PREFILTER_PATTERN) & text.rlike(PERSON_PATTERN)
    return coalesce(
        may_have_entity & text.rlike(MENTION_PATTERN) | has_person, lit(False)
    )


def normalise_entity(body: Column, significant: Column) -> Column:
    """Return the canonical form of an entity: its significant characters, lower-cased."""
    return lower(array_join(regexp_extract_all(body, significant, 0), ""))


def apply_original_format(
    body: Column, surrogate: Column, significant: Column
) -> Column:
    """Apply the punctuation and capitalisation of the mention's body to the surrogate."""
    aligned_chars = arrays_zip(
        split(body, significant).alias("gap"),
        regexp_extract_all(body, significant, 0).alias("old"),
        _split_characters(surrogate).alias("new"),
    )

    def format_char(entry: Column) -> Column:
        is_upper = entry["old"] != lower(entry["old"])
        new_char = when(is_upper, upper(entry["new"])).otherwise(entry["new"])
        return concat_ws("", entry["gap"], new_char)

    return array_join(transform(aligned_chars, format_char), "")
