"""Replace personal data and secrets by surrogates of the same kind and format.

A surrogate comes from a keyed permutation of all values of the same format: digits stay
digits, letters stay in their script and case, punctuation stays in place.  Names become other
names: listed ones a listed one of the same gender, all others a new one made of syllables.
So the same value always gets the same surrogate, in any document and on any machine,
different values never share one, and none keeps its own value.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv6Address

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8

# First and last letters of scripts whose letters stand in for each other.
SCRIPTS = ["àÿ", "āž", "αω", "ая", "את", "ءي", "अह", "ぁん", "ァン", "一鿕", "가힣"]

TITLES = {
    "male": ["Mr", "Herr", "Monsieur", "Señor"],
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora"],
    "any": ["Dr", "Prof"],
}
GIVEN_NAMES = {
    "male": (
        "James John Robert Michael William David Thomas Daniel Richard Joseph Charles "
        "Christopher Matthew Anthony Mark Steven Andrew Paul Joshua Kenneth Kevin Brian George "
        "Timothy Ronald Edward Jason Jeffrey Ryan Jacob Nicholas Eric Jonathan Stephen Larry "
        "Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Jack Dennis Tyler Aaron "
        "Henry Adam Nathan Oliver Harry Liam Noah Ethan Lucas Simon Martin Hans Peter Stefan "
        "Jürgen Klaus Wolfgang Werner Helmut Dieter Manfred Uwe Günter Heinz Karl Horst Bernd "
        "Frank Ralf Jens Jörg Andreas Matthias Markus Sebastian Tobias Florian Felix Lukas Leon "
        "Jonas Maximilian Philipp Jan Tim Niklas Friedrich Otto Rainer Sven Holger Pierre "
        "Michel François Laurent Jean Jacques Philippe Alain Bernard Christophe Nicolas "
        "Frédéric Julien Olivier Stéphane Sébastien Antoine Guillaume Mathieu Vincent Thierry "
        "Pascal Éric Louis Hugo Gabriel Arthur Jules Étienne Rémi Benoît Gilles André Marcel "
        "Yves Carlos Miguel José Pablo Juan Antonio Manuel Francisco Javier Jesús Alejandro "
        "Rafael Fernando Sergio Luis Jorge Alberto Álvaro Diego Adrián Raúl Enrique Ramón "
        "Vicente Andrés Joaquín Santiago Eduardo Víctor Roberto Pedro Jaime Ignacio Alfonso "
        "Ricardo Salvador Emilio Tomás Rubén Óscar"
    ).split(),
    "female": (
        "Mary Patricia Jennifer Linda Elizabeth Susan Sarah Karen Barbara Jessica Margaret Lisa "
        "Betty Sandra Ashley Dorothy Kimberly Emily Donna Michelle Carol Amanda Melissa Deborah "
        "Stephanie Rebecca Laura Sharon Cynthia Kathleen Amy Angela Shirley Brenda Emma Pamela "
        "Nicole Helen Samantha Katherine Christine Rachel Carolyn Janet Olivia Heather Diane "
        "Julie Joyce Victoria Kelly Lauren Megan Hannah Alice Jane Charlotte Amelia Sophia "
        "Chloe Lucy Anna Ursula Monika Sabine Petra Renate Helga Karin Brigitte Ingrid Erika "
        "Gisela Susanne Gabriele Andrea Claudia Birgit Heike Martina Angelika Katrin Anja "
        "Stefanie Julia Katharina Lena Lea Leonie Johanna Greta Frieda Hannelore Ute Silke Anke "
        "Kerstin Tanja Jana Marie Camille Nathalie Sophie Isabelle Sylvie Catherine Martine "
        "Françoise Valérie Véronique Céline Sandrine Aurélie Émilie Élodie Juliette Léa Manon "
        "Chloé Inès Jeanne Louise Margaux Hélène Monique Jacqueline Geneviève Amélie Delphine "
        "Virginie Pauline Mathilde Carmen Lucía María Elena Ana Isabel Dolores Pilar Teresa "
        "Rosa Cristina Marta Paula Sara Raquel Beatriz Silvia Rocío Mercedes Concepción Alicia "
        "Irene Alba Sofía Daniela Valeria Ángela Inés Natalia Verónica Lorena Yolanda Nuria "
        "Gloria Esperanza Josefa Montserrat"
    ).split(),
    "untold": (
        "Priya Rahul Amit Anil Arjun Deepak Sunita Anjali Sanjay Vijay Wei Ming Xin Hiroshi Kenji "
        "Yuki Mohammed Muhammad Ahmed Fatima Aisha Omar Hassan Ibrahim Yusuf Mehmet Ayşe Ivan Olga "
        "Dmitri Svetlana Piotr Agnieszka"
    ).split(),
}
# Surnames that are no common words: a capital word before one is a given name.
SURNAMES = ("Smith Johnson Williams Jones Davis Miller Wilson Anderson Thomas Jackson Thompson Robinson Lewis "
            "Müller Schmidt Schneider Fischer Weber Wagner Becker Hoffmann Schäfer Dubois Durand Lefebvre Moreau "
            "Laurent Garnier García Rodríguez González Fernández López Martínez Sánchez Pérez Gómez Patel Singh "
            "Sharma Kumar Nguyen Kim Chen Wang Zhang").split()
NO_GIVEN_NAMES = ("The A An And Or But In On At By For From Of To With Dear Agent Judge Both Der Die Das Und "
                  "Le La Les El Los Las Y Et").split()
# Names that are also common words: alone they are not taken for the person.
COMMON_WORDS = set("Will Mark Frank Jack Rosa Alba Pilar Gloria Jan Tim May Grace Rose".split())
BRANDS = ["Pepper", "Martens", "Who", "Bean"]  # after a title, yet no persons
GENDERS = {name: gender for gender, names in GIVEN_NAMES.items() for name in names}
TITLE_GENDERS = {title: gender for gender, titles in TITLES.items() for title in titles}
RESERVED_DOMAIN = "example"

EMAIL = re.compile(r"(?<![\w.+-])([\w.+-]+)@((?:[\w-]+\.)+)([^\W\d_]{2,})")
SECRET = re.compile(r"((?:token|secret|password|passwd|api[_-]?key)\s*[=:]\s*[\"']?)"
                    r"([^\s\"']{8,})", re.IGNORECASE)
KEY = re.compile(r"((?i:\bbearer )\s*|\b(?:AKIA|ASIA|AIza|gh[opsu]_|xox[bp]-|sk_live_))([\w.~+/-]{16,}=*)")
KEY_MARKS = ["earer ", "EARER ", "AKIA", "ASIA", "AIza", "gh", "xox", "sk_live_"]
NETWORK = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])")
BYTE = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
PHONE_WORDS = ["phone", "tel", "telephone", "call", "mobile", "cell", "fax", "whatsapp", "telefon",
               "telefonnummer", "handy", "mobil", "rufnummer", "téléphone", "tél", "portable",
               "teléfono", "móvil", "llame al"]
AFTER_WORD = "|".join(f"(?<={word}{mark})" for word in PHONE_WORDS
                      for mark in (" ", ": ", ":", r"\. ", r"\.: ", " is ", " ist ", " est ", " es "))
DATE = r"\d\d[./-]\d\d[./-](?:19|20)\d\d(?!\d)"
ALONE = r"(?![ .-]?\d|\w)"  # no part of a longer number
PHONES = [
    # three, three and four digits, after any country code
    r"(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}(?![\w-])",
    # any layout after a country code
    rf"(?:\+ ?{COUNTRY}|00{COUNTRY}(?=[ /(-]))(?:[ ./()-]{{0,3}}\d){{6,12}}(?!\w|-\d)",
    # ten digits in one, whose area and exchange codes can exist
    rf"(?<!#)[2-9]\d\d[2-9]\d{{6}}{ALONE}",
    # nine to twelve digits from the 0 for calls inside a country
    rf"(?!{DATE})(?=(?:\D{{0,3}}\d){{9,12}}{ALONE})\(?0[1-9]\d{{0,4}}\)?(?:[ ./-]{{1,3}}\d{{2,8}}){{1,5}}{ALONE}",
    rf"(?<!#)0[1-9]\d{{8,10}}{ALONE}",
    # nine digits as 3-3-3 or 3-2-2-2
    rf"(?<!\d )[6-9]\d\d(?:(?:[ -]\d{{3}}){{2}}|(?:[ .-]\d\d){{3}}){ALONE}",
]
NUMBERS = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in {
    "account": r"\b[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
    "phone": rf"(?<![\w.+-])(?:{'|'.join(PHONES)})",
    "social": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "card": r"(?<![\w+.-])\d(?:[ -]?\d){12,18}(?![\w]|-\d)",
    "address": rf"(?<![\w.])(?<![Vv]ersion )(?<![Rr]elease )(?<![Bb]uild )(?:{BYTE}\.){{3}}{BYTE}(?![\w]|\.\d)",
    # any six to fourteen digits after a word that announces a phone number
    "called": rf"(?=[(\d])(?i:{AFTER_WORD})(?!{DATE})\(?\d(?:[ ./()-]{{0,2}}\d){{5,13}}(?!\w)",
}.items()))
CAPITAL = r"[^\W\d_a-zß-öø-ÿ][^\W\d_]+"
INTRODUCTIONS = ["my name is", "My name is", "ich heiße", "Ich heiße", "mein Name ist",
                 "Mein Name ist", "je m'appelle", "Je m'appelle", "mon nom est", "Mon nom est",
                 "me llamo", "Me llamo", "mi nombre es", "Mi nombre es"]


def _any_of(words: list[str]) -> str:
    """Pattern for any of the words, sorted by first letter so that few are tried."""
    return "|".join(f"{first}(?:{'|'.join(re.escape(w[1:]) for w in words if w[0] == first)})"
                    for first in sorted({w[0] for w in words}))


KNOWN = f"(?:{_any_of([*GENDERS, *(name.upper() for name in GENDERS)])})"
NAME = re.compile(rf"\b(?:(?:{_any_of([t for x in TITLES.values() for t in x])})\.? "
                  rf"(?!(?:{'|'.join(BRANDS)})\b)(?:({CAPITAL}) )?"
                  rf"|(?:{_any_of(INTRODUCTIONS)}) ({CAPITAL}) |({KNOWN}(?:[ -]{KNOWN})*) "
                  rf"|(?!(?:{'|'.join(NO_GIVEN_NAMES)}) )({CAPITAL}) (?=(?:{'|'.join(SURNAMES)})\b))"
                  r"(?:[A-Z]\. )?(?:(?:von|van|zu|de|del|la|der|den|du|le) ){0,2}"
                  rf"((?:[OD]['’])?{CAPITAL}(?:-{CAPITAL})?)\b")


# New names are syllables of a consonant and a vowel before an ending.  No ending is the end of
# another one that is longer by whole syllables, so different numbers never spell one name.
SYLLABLES = [c + v for c in "bdfgklmnprstvz" for v in "aeiou"]
ENDINGS = {"surname": ["berg", "ford", "mann", "well", "ner", "ler", "sen", "ton"],
           "given": ["dov", "wyn", "mea", "zan"]}
LETTERS = "abcdefghijklmnopqrstuvwxyz"
ACCENTED = LETTERS + "".join(c for c in map(chr, range(0xDF, 0x180)) if c.isalpha() and c == c.lower())


@lru_cache(None)
def alphabet(letter: str) -> str:
    """Characters that may stand in for a digit or lower-case letter, itself included."""
    for same in ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz"):
        if letter in same:
            return same
    for first, last in SCRIPTS:
        if first <= letter <= last:
            return "".join(c for c in map(chr, range(ord(first), ord(last) + 1))
                           if c.isalpha() and c.lower() == c and len(c.upper()) == 1
                           and unicodedata.normalize("NFC", c) == c) if letter != "ß" else letter
    return letter


LETTER_RUN = re.compile(r"[^\W\d_]+")
SURNAME_PART = re.compile(r"[^\W\d_]{2,}")  # not the O of O'Neill


class Surrogates:
    """Surrogates under one secret key."""

    def __init__(self, key: str):
        self.key = blake2b(key.encode(), digest_size=32).digest()

    def _mix(self, half: int, turn: int, bits: int, use: str) -> int:
        size = bits // 8 + 1
        text = f"{use}|{turn}|{bits}|{half}".encode("utf-8", "surrogatepass")
        out, block = b"", 0
        while len(out) < size:
            out += blake2b(text + b"|%d" % block, key=self.key).digest()
            block += 1
        return int.from_bytes(out[:size], "little") & ((1 << bits) - 1)

    def _walk(self, value: int, count: int, use: str, turns: range, back: bool) -> int:
        """Feistel network over an even number of bits, again until below ``count``."""
        bits = (max(2, (count - 1).bit_length()) + 1) // 2
        while True:
            left, right = value >> bits, value & ((1 << bits) - 1)
            for turn in turns:
                if back:
                    left, right = right ^ self._mix(left, turn, bits, use), left
                else:
                    left, right = right, left ^ self._mix(right, turn, bits, use)
            value = left << bits | right
            if value < count:
                return value

    def number(self, value: int, count: int, use: str) -> int:
        """Another number below ``count``: a permutation without fixed points."""
        if count < 2:
            return value
        hidden = self._walk(value, count, use, range(ROUNDS), False)
        return self._walk((hidden + 1) % count, count, use, range(ROUNDS - 1, -1, -1), True)

    def like(self, text: str, use: str, sets=alphabet) -> str:
        """Another text of the same format; upper and lower case count as the same text."""
        lower = [c.lower() if len(c.lower()) == 1 else c for c in text]
        value, count, used = 0, 1, [sets(c) for c in lower]
        for c, same in zip(lower, used):
            value, count = value * len(same) + same.index(c), count * len(same)
        value = self.number(value, count, f"{use}|{'|'.join(s[0] for s in used)}")
        out = []
        for old, same in zip(reversed(text), reversed(used)):
            value, at = divmod(value, len(same))
            out.append(same[at].upper() if old.isupper() and len(same) > 1
                       else same[at] if len(same) > 1 else old)
        return "".join(reversed(out))

    # one method for each kind

    def email(self, found: re.Match) -> str:
        labels = found[2][:-1].split(".")
        own = labels[:-1] if labels[-1].lower() == RESERVED_DOMAIN else labels
        new = [self.like(x, "domain") for x in own]
        while new and len(own) == len(labels) and new[-1].lower() == RESERVED_DOMAIN:
            new[-1] = self.like(new[-1], "domain")  # would meet addresses of the reserved domain
        return f"{self.like(found[1], 'mailbox')}@{'.'.join(new + labels[len(own):])}.{found[3]}"

    def secret(self, found: re.Match) -> str:
        hexadecimal = re.fullmatch("[0-9a-fA-F]+", found[2])
        return found[1] + self.like(found[2], "secret", (
            lambda c: "0123456789" if c.isdigit() else "abcdef") if hexadecimal else alphabet)

    def address(self, found: re.Match) -> str:
        value = int.from_bytes(bytes(map(int, found[0].split("."))), "big")
        return ".".join(map(str, self.number(value, 1 << 32, "address").to_bytes(4, "big")))

    def card(self, found: re.Match) -> str:
        digits = re.sub(r"\D", "", found[0])
        if _check_digit(digits[:-1]) == digits[-1]:
            body = self.like(digits[:-1], "card")
            return _refill(found[0], body + _check_digit(body))
        while True:  # a number that fails the check never meets one that passes
            digits = self.like(digits, "number")
            if _check_digit(digits[:-1]) != digits[-1]:
                return _refill(found[0], digits)

    def account(self, found: re.Match) -> str:
        text = found[0].replace(" ", "")
        country, check, body = text[:2], text[2:4], text[4:]
        if _remainder(body + country + check) != 1:
            return found[0]
        body = self.like(body, f"account {country}")
        new = iter(f"{country}{98 - _remainder(body + country + '00'):02d}{body}")
        return "".join(c if c == " " else next(new) for c in found[0])

    def network(self, found: re.Match) -> str:
        try:
            value = int(IPv6Address(found[0]))
        except ValueError:  # a time or another number with colons
            return found[0]
        new = str(IPv6Address(self.number(value, 1 << 128, "network"))) if value > 1 else found[0]
        return new.upper() if found[0].isupper() else new

    def coined(self, name: str, kind: str) -> str:
        """A new name for one in Latin letters; upper and lower case count as the same name."""
        letters = LETTERS if name.isascii() else ACCENTED
        lower = name.lower()
        if not all(c in letters for c in lower):
            return self.like(name, "name")
        value = 0
        for c in lower:
            value = value * len(letters) + letters.index(c)
        value = self.number(value, len(letters) ** len(lower), f"{kind}|{len(letters)}|{len(lower)}")
        value += sum(len(letters) ** n for n in range(len(lower)))  # names of other lengths come before
        value, ending = divmod(value, len(ENDINGS[kind]))
        stem, value = "", value + 1
        while value:
            value, at = divmod(value - 1, len(SYLLABLES))
            stem += SYLLABLES[at]
        if letters is ACCENTED:  # its first vowel keeps it apart from names without accents
            stem = stem[0] + "áéíóú"["aeiou".index(stem[1])] + stem[2:]
        new = stem + ENDINGS[kind][ending]
        return new.upper() if name.isupper() and len(name) > 1 else new.capitalize()

    def phone(self, found: re.Match) -> str:
        """Another number of as many digits; country code and leading zeros stay."""
        code = re.match(rf"(?:\+ ?|00){COUNTRY}", found[0])
        code = code[0] if code else ""
        digits = re.sub(r"\D", "", found[0][len(code):])
        own = digits.lstrip("0")
        if own:
            least = 10 ** (len(own) - 1)
            own = str(least + self.number(int(own) - least, 9 * least, "phone"))
        return code + _refill(found[0][len(code):], digits[:len(digits) - len(own)] + own)

    called = phone

    def social(self, found: re.Match) -> str:
        return self.like(found[0], "social")

    def given_name(self, name: str, gender: str | None = None) -> str:
        """A listed name for a listed one; others never get a listed name alone.

        An unlisted name whose title tells the gender gets a listed name of that gender with
        its own surrogate behind it, which keeps it apart from all others.
        """
        listed = name.title()
        if listed in GENDERS:
            same = GIVEN_NAMES[GENDERS[listed]]
            new = same[self.number(same.index(listed), len(same), GENDERS[listed])]
            return new.upper() if name.isupper() else new
        new = self.coined(name, "given")
        if gender not in GIVEN_NAMES:
            return new
        same = GIVEN_NAMES[gender]
        return f"{same[self._mix(0, 0, 32, f'{gender}|{name.lower()}') % len(same)]}-{new}"

    def names(self, text: str) -> str:
        """Full names, and where they stand in the text again their parts alone."""
        known = {}

        def surname(word: re.Match) -> str:
            known[word[0]] = self.coined(word[0], "surname")
            return known[word[0]]

        def full(found: re.Match) -> str:
            first = next((n for n in (1, 2, 3, 4) if found[n]), 5)
            (start, end), last = found.span(first), found.start(5)
            gender = TITLE_GENDERS.get(re.match(r"\w+", found[0])[0])

            def given(word: re.Match) -> str:
                new = self.given_name(word[0], gender)
                if word[0].title() not in COMMON_WORDS:
                    known[word[0]] = new
                return new

            before = LETTER_RUN.sub(given, text[start:end]) if first < 5 else ""
            return text[found.start():start] + before + text[end if first < 5 else start:last] \
                + SURNAME_PART.sub(surname, found[5])

        parts, at = [], 0
        for found in NAME.finditer(text):
            parts += [(text[at:found.start()], False), (full(found), True)]
            at = found.end()
        if not parts:
            return text
        parts.append((text[at:], False))
        again = re.compile(rf"\b(?:{'|'.join(map(re.escape, known))})\b")
        return "".join(part if done else again.sub(lambda m: known[m[0]], part)
                       for part, done in parts)

    def replace(self, text: str | None) -> str | None:
        """The text with surrogates for all that is found; null stays null."""
        if not text:
            return text
        if "=" in text or ":" in text:
            text = SECRET.sub(self.secret, text)
        if any(mark in text for mark in KEY_MARKS):
            text = KEY.sub(self.secret, text)
        if "::" in text or text.count(":") > 6:
            text = NETWORK.sub(self.network, text)
        if "@" in text:
            text = EMAIL.sub(self.email, text)
        if re.search(r"\d", text):
            text = NUMBERS.sub(lambda m: getattr(self, m.lastgroup)(m), text)
        return self.names(text)


def _refill(form: str, digits: str) -> str:
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in form)


def _check_digit(digits: str) -> str:
    """Luhn check digit of card numbers."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _remainder(text: str) -> int:
    """Remainder by 97 of an account number, letters as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in text)) % 97


def replace_personal_data(text: Column, key: str) -> Column:
    """The text column with surrogates under ``key`` (keep it secret, or they can be undone).

    Found are e-mail and network addresses, phone, card, social-security and bank-account
    numbers, assigned tokens and passwords, keys known by their first letters, and names after a
    title, an introduction ("my name is") or a known given name, or before a known surname.  Phone numbers are known by their country code, by the layouts
    usual in English, German, French and Spanish, or by a word such as "phone" before them.
    Whole texts are searched; null and empty texts stay as they are, and other columns are
    not touched.
    """

    def each(texts: pd.Series) -> pd.Series:
        surrogates = Surrogates(key)
        return texts.map(surrogates.replace, na_action="ignore")

    return F.pandas_udf(each, "string")(text)
