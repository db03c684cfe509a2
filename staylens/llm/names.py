"""Reference data for person names (by script) and street names."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """A Unicode script: its regex name, letters for generating synthetic words, and given names."""

    name: str
    consonants: str
    vowels: str
    female: str
    male: str


# Common given names that are not also everyday words.
SCRIPTS = (
    Script(
        "Latin",
        consonants="bcdfghklmnprstvz",
        vowels="aeiou",
        female="""Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth
        Emily Emma Fatima Giulia Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura
        Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Priya
        Sabine Sarah Sofia Sophie Susan Ursula""",
        male="""Ahmed Alejandro Andreas Andrew Anthony Antonio Carlos Charles Christopher Daniel
        David Edward François George Giovanni Hans Henry Jacques James Javier John José Joseph Juan
        Jürgen Klaus Luis Matthew Michael Miguel Mohammed Nicolas Pablo Paul Peter Philippe Pierre
        Rahul Richard Robert Stefan Thomas William Wolfgang""",
    ),
    Script(
        "Cyrillic",
        consonants="бвгдзклмнпрстфх",
        vowels="аеиоу",
        female="Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        male="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей",
    ),
    Script(
        "Greek",
        consonants="βγδζθκλμνπρτφχ",
        vowels="αεηιο",
        female="Αικατερίνη Άννα Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία Σοφία",
        male="Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
    ),
)

# Honorifics that precede a name.
TITLES = "Dr Dra Frau Herr Herrn Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"

# Words that end a street name.
STREET_SUFFIXES = "Ave Avenue Blvd Boulevard Crescent Lane Rd Road Street Terrace"

# Gendered and patronymic name suffixes.
GENDERED_ENDINGS = """a dóttir ev eva o ov ova ová ska ski sky son
а ев ева евич евна ин ина ов ова ович овна ская ский я ας ης ος ου"""


def given_name_pools() -> list[list[str]]:
    """Return one list of given names per script and gender."""
    return [
        names.split() for script in SCRIPTS for names in (script.female, script.male)
    ]
