"""Common person names and titles, by script and gender."""

import unicodedata
from typing import NamedTuple

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"


class Script(NamedTuple):
    """The letters, common names and gender-specific name suffixes of a writing system."""

    vowels: str
    consonants: str
    given: dict[str, list[str]]
    family: dict[str, list[str]]
    given_endings: dict[str, list[str]]
    family_endings: dict[str, list[str]]


def _names_by_gender(female: str, male: str | None = None) -> dict[str, list[str]]:
    male = male or female
    return {
        FEMALE: female.split(),
        MALE: male.split(),
        UNKNOWN: f"{female} {male}".split(),
    }


SCRIPTS = {
    "LATIN": Script(
        vowels="aeiou",
        consonants="bcdfghklmnprstvz",
        given=_names_by_gender(
            """alice amanda anna barbara camille carmen catherine charlotte chloé claire elena
            elizabeth emily emma fatima hannah helen ingrid isabel jane jennifer jessica julia karen
            katharina laura linda lisa lucía margaret maria maría marie mary monika nancy nicole
            olivia patricia priya rachel rebecca sabine sandra sarah sofia sophie susan ursula""",
            """ahmed alexander andreas andrew anthony antonio bob brian carlos charles christopher
            daniel david diego edward françois george hans jacques james javier john jorge josé
            joseph juan jürgen kevin klaus luis manuel matthew michael miguel mohammed nicolas pablo
            paul peter pierre richard robert stefan steven thomas william wolfgang""",
        ),
        family=_names_by_gender(
            """adams baker becker bernard campbell castro clarke dubois evans fischer fontaine
            gomez harris hoffmann keller lambert lopez meyer moreau morris navarro ortega parker
            petit ramos richter romero schneider turner wagner walker weber"""
        ),
        given_endings=_names_by_gender("a ia ine elle", "o us an ert"),
        family_endings=_names_by_gender("son er ez ard man"),
    ),
    "CYRILLIC": Script(
        vowels="аеиоу",
        consonants="бвгдзклмнпрст",
        given=_names_by_gender(
            "анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия",
            "александр алексей андрей владимир дмитрий иван игорь михаил николай павел сергей юрий",
        ),
        family=_names_by_gender(
            "волкова зайцева козлова лебедева морозова новикова орлова соколова",
            "волков зайцев козлов лебедев морозов новиков орлов соколов",
        ),
        given_endings=_names_by_gender("а ия ина", "ий ор ан"),
        family_endings=_names_by_gender("ова ина ская", "ов ин ский"),
    ),
    "GREEK": Script(
        vowels="αειο",
        consonants="βγδθκλμνπρτ",
        given=_names_by_gender(
            "αικατερίνη βασιλική γεωργία δήμητρα ειρήνη ελένη μαρία σοφία",
            "βασίλης γεώργιος γιάννης δημήτρης ιωάννης κωνσταντίνος νίκος χρήστος",
        ),
        family=_names_by_gender(
            "βλάχου καραγιάννη μακρή νικολαΐδου παπαδάκη",
            "βλάχος καραγιάννης μακρής νικολαΐδης παπαδάκης",
        ),
        given_endings=_names_by_gender("α ία η", "ος ης ας"),
        family_endings=_names_by_gender("ίδου άκη", "ίδης άκης"),
    ),
}

GENDER_BY_NAME = {
    name: gender
    for script in SCRIPTS.values()
    for gender in (FEMALE, MALE)
    for name in script.given[gender]
}

GENDER_BY_TITLE = {
    title: gender
    for gender, titles in {
        FEMALE: "Mrs Ms Miss Frau Mme Madame Sra Señora Doña Госпожа госпожа Κυρία κυρία",
        MALE: "Mr Herr Herrn Monsieur Sr Señor Господин господин Κύριος κύριος",
        UNKNOWN: "Dr Mx Prof",
    }.items()
    for title in titles.split()
}


def detect_script(letter: str) -> Script | None:
    """Return the script of a letter, or None if it is not in `SCRIPTS`."""
    return SCRIPTS.get(unicodedata.name(letter, "").partition(" ")[0])
