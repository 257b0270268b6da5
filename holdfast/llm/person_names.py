"""Common given names by script and gender, and alphabets for generating other synthetic words."""

# The lists are disjoint and exclude names that are also common words.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Anna Barbara Carmen Catherine Charlotte Chloé Claudia Elena Elizabeth Emily Emma
        Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria
        Marie Mary Monika Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula
        """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Andrew Antonio Carlos Charles Christopher Daniel David Diego François George Hans
        Henry Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel
        Mohammed Paul Peter Pierre Rahul Richard Robert Stefan Thomas William
        """.split(),
    (
        "Cyrillic",
        "female",
    ): """
        Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия
        """.split(),
    (
        "Cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Борис Дмитрий Иван Игорь Максим Михаил Николай Павел Сергей
        """.split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Βασιλική Δήμητρα Ελένη Ιωάννα Κατερίνα Μαρία Χριστίνα".split(),
    (
        "Greek",
        "male",
    ): "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

# The last letters of most female given names in these scripts.
FEMALE_LAST_LETTERS = "aeiyаяαηάή"

# Honorifics that precede a name, keyed by gender, and honorifics that follow a name.
TITLES = {
    "female": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Mlle", "Sra", "السيدة", "श्रीमती"),
    "male": ("Mr", "Herr", "Sr", "السيد", "श्री"),
    None: ("Dr", "Prof"),
}
TRAILING_TITLES = ("先生", "女士", "さん", " 씨")

# Form field labels that precede a colon and a name.
LABELS = (
    "Name",
    "Full name",
    "Nom",
    "Nombre",
    "Имя",
    "姓名",
    "氏名",
    "이름",
    "성명",
    "الاسم",
    "नाम",
)

# Stop words that often start a sentence and are never treated as part of a name.
SENTENCE_STARTS = """
    After All Also And As At But By Dear For From Here How However If In It Its Not Now On Once Our
    Please Regards She Thank Thanks That The Their Then There These They This Those We What When
    Where Which While Who Why With Yes You Your
    Aber Bitte Der Die Ein Eine Er Es Ich Sie Und Wir
    Elle Et Il Ils Je Les Mais Merci Nous Une Vous
    El Ella Gracias Los Pero Por Una
    """.split()

# Lowercase particles that precede a surname.
SURNAME_PARTICLES = (
    "da",
    "de",
    "de la",
    "del",
    "di",
    "du",
    "van",
    "van den",
    "van der",
    "von",
)

# Surname suffixes that indicate gender.
GENDERED_ENDINGS = (
    *("ová", "ova", "eva", "ov", "ev", "ska", "ski"),
    *("ова", "ева", "ина", "ская", "ов", "ев", "ин", "ский"),
    *("ου", "ος", "ης", "ας", "η"),
)

# Characters are substituted within the same alphabet, so synthetic words stay pronounceable.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеёиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)

# Fallback replacements for all other letters, keyed by Unicode script.
SCRIPT_LETTERS = {
    "Latin": "çčďğłńñřšťžż",
    "Cyrillic": "йъьєії",
    "Greek": "ςϊϋ",
    "Arabic": "ابتجحدرزسعفقكلمنهوي",
    "Hebrew": "אבגדהוזחטילמנסערשת",
    "Devanagari": "कगचजतदनपबमयरलवशसह",
    "Han": "王李张刘陈杨黄赵吴周林山田中明华",
    "Hiragana": "あいうかきこさしたなはまやゆりわ",
    "Katakana": "アイウカキコサシタナハマヤユリワ",
    "Hangul": "김이박최정강민서준지현수영",
}
