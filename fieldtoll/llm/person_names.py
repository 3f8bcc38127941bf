"""Reference data on person names and their Unicode scripts, used by the surrogate generator."""

from __future__ import annotations

import hmac
from collections.abc import Iterable

# Common given names, with one entry per script and gender.
GIVEN_NAMES = (
    """Alice Amanda Amy Ana Angela Anna Anne Ashley Barbara Betty Camille Carmen Catherine Charlotte
    Christine Claire Claudia Deborah Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane
    Jennifer Jessica Julia Karen Kimberly Laura Linda Lisa Lucía Margaret Maria María Marie Mary
    Melissa Michelle Monika Nancy Nathalie Nicole Olivia Patricia Priya Rachel Rebecca Sabine Sandra
    Sarah Sharon Sofia Sophie Stephanie Susan Ursula""",
    """Adam Ahmed Alejandro Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles
    Christopher Daniel David Donald Edward Eric Fernando François George Hans Henry Jacob Jacques
    James Jason Javier Jeffrey John Jonathan Jorge José Joseph Joshua Juan Jürgen Kenneth Kevin
    Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas Patrick Paul Pedro Peter Pierre Rahul
    Richard Robert Ronald Ryan Samuel Stefan Stephen Steven Thomas Timothy William Wolfgang""",
    "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
)

# Honorifics that precede a name, keyed by the gender they indicate.
TITLES = {
    "female": "Mrs Ms Miss Frau Mme Mlle Sra Srta",
    "male": "Mr Herr Sr",
    "unknown": "Dr Prof Mx",
}

# Particles that appear between the parts of a name. These are preserved.
PARTICLES = "al bin da das de del della den der di dos du el ibn la las le los ter van von".split()

# Words that are capitalized in headlines but are not part of a name.
FUNCTION_WORDS = (
    "And Are As At But By For From Has In Is It Of On Or That The To Was With".split()
)

# Names that are also verbs starting a question or wish, and the words that signal the verb usage.
VERB_NAMES = "Can Do Grant Hope Mark May Will".split()
VERB_OBJECTS = "I he it my she that the there they this we you your".split()

# Surname suffixes that indicate gender or origin. These are preserved.
SURNAME_SUFFIXES = (
    "son sen ez ski ska ova ов ова ев ева ин ина ский ская ίδης ίδου ος ου".split()
)

# Consonants and vowels used to generate synthetic names and letters, by Unicode script.
LETTERS_BY_SCRIPT = {
    "Cyrillic": ("бвгдзклмнпрстф", "аеиоу"),
    "Greek": ("βγδκλμνπρτφχ", "αεηιο"),
    "Latin": ("bdfghklmnprstvz", "aeiou"),
}

# (female, male) suffixes for synthetic given names, by Unicode script.
GIVEN_NAME_SUFFIXES = {
    "Cyrillic": ("а", "ий"),
    "Greek": ("α", "ος"),
    "Latin": ("a", "o"),
}


def build_given_name_mapping(key: str, groups: Iterable[str]) -> dict[str, str]:
    """Map each name to another in its group, one-to-one, using a keyed cyclic permutation.

    A name listed in several groups belongs to the first.
    """
    mapping = {}
    for group in groups:
        cycle = sorted(
            set(group.split()) - mapping.keys(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        if len(cycle) < 2 or not all(map(str.isalpha, cycle)):
            raise ValueError(
                "A group of given names needs two or more, made of letters only."
            )
        mapping.update(zip(cycle, cycle[1:] + cycle[:1]))
    return mapping
