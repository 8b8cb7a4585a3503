"""Java regular expressions and small word lists for detecting personal data (PII) in text."""

from __future__ import annotations

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """alice amelia anna camille carmen chloé claire elena elizabeth emily emma
        hannah isabel jane jennifer julia laura linda lucía maria marie mary olivia sarah sophie
        susan""".split(),
    (
        "latin",
        "male",
    ): """andrew antoine carlos daniel david diego george hans henry jacques james
        javier john josé juan klaus lukas michael miguel paul peter pierre richard robert thomas
        william""".split(),
    (
        "cyrillic",
        "female",
    ): "анна дарья екатерина елена ирина мария наталья ольга татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей дмитрий иван михаил павел сергей".split(),
    ("greek", "female"): "αικατερίνη βασιλική γεωργία ελένη μαρία σοφία".split(),
    (
        "greek",
        "male",
    ): "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος χρήστος".split(),
}
# Honorifics. Any capitalised word that follows one is treated as a name.
TITLES = "Mr Mrs Ms Miss Mx Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
# Name suffixes that indicate gender.
GENDERED_ENDINGS = """a ov ova ev eva ski ska а я ов ова ев ева ин ина ский ская
    α η ας ης ος ου""".split()

# Replacement characters by character class: digits, and each script's vowels and consonants.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζθκλμνπρστφχ",
    r"\p{IsArabic}": "بتجحدرزسشصعفقكلمن",
    r"\p{IsHebrew}": "בגדהזחטכלמנספקרש",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡林",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
COUNTRY_CODE = r"^\+(?:[17]|\d\d)"
SECRET_PREFIX = "AKIA|gh[pousr]_|sk-"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_MAILBOX = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+"
_LABEL = r"[\p{L}\p{N}-]{1,63}+"
_NAME = r"\p{Lu}\p{Ll}{1,30}+"

# PII types detectable from their format alone. If several patterns match, the first listed wins.
PII_PATTERNS = {
    "email": rf"{_MAILBOX}@(?:{_LABEL}\.){{1,8}}\p{{L}}{{2,24}}",
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "card": r"(?<!\d\.)\d{4}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,13}",
}
_SECRET = (
    r"(?=[\w+/-]{16})(?=[\w+/-]{0,64}\d)"
    rf"""(?:{SECRET_PREFIX}|(?<=(?i:key|password|secret|token)["']? ?[=:] ?["']?))[\w+/-]{{16,}}+"""
)
STRUCTURED_PII_PATTERN = "|".join([*PII_PATTERNS.values(), _SECRET])

_GIVEN_NAME = "|".join(
    name.capitalize() for names in GIVEN_NAMES.values() for name in names
)
PERSON_PATTERN = (
    rf"(?={_NAME}\.? \p{{Lu}})"
    rf"(?:(?:{'|'.join(TITLES)})\.?(?: {_NAME})?|(?<given>{_GIVEN_NAME})(?! \k<given>))"
    rf" {_NAME}(?:-{_NAME})?"
)
