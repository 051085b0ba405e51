"""Private data replaced by surrogates of the same type, by DataFrame functions alone.

E-mail addresses, IPv4 addresses, card and phone numbers, and person names get a
replacement drawn by a keyed hash. The same entity has the same surrogate in
every document, two entities never share one, and none is a real entity of the
corpus: surrogates are checked over all entities and drawn again where they
clash. Digits stay digits in the same layout, names keep their gender and script.
A number in another layout or an address in another case is the same entity, and
a part of a name that stands alone follows the full name in the same document.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import tables

# Common given names by script and gender; a surrogate comes from the same list.
GIVEN = {
    "latin_f": "Anna Maria Laura Sophie Julia Emma Clara Lucia Marie Elena Sarah Alice Carmen Ingrid Nora Emily",
    "latin_m": "Thomas Peter Daniel Michael Lucas David Pablo Hugo Martin James Felix Carlos Pierre Johann Robert Oliver",
    "cyrillic_f": "Анна Мария Елена Ольга Наталья Ирина Светлана Татьяна",
    "cyrillic_m": "Иван Сергей Дмитрий Алексей Андрей Николай Михаил Павел",
    "greek_f": "Μαρία Ελένη Κατερίνα Σοφία Άννα Ιωάννα Βασιλική Δήμητρα",
    "greek_m": "Γιώργος Γιάννης Δημήτρης Νίκος Κώστας Παναγιώτης Μιχάλης Αλέξανδρος",
}
# More given names that are recognised. Those that are also common words are left out.
KNOWN = {
    "latin_f": "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Karen Nancy Lisa Betty Margaret Sandra Ashley Kimberly Donna Michelle Carol Amanda "
    "Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Katherine Catherine Christine Samantha Debra Rachel "
    "Janet Carolyn Heather Diane Olivia Julie Joyce Victoria Kelly Christina Joan Evelyn Judith Andrea Hannah Megan Jacqueline Martha Gloria Teresa Ann Anne "
    "Sara Kathryn Janice Jean Abigail Sophia Isabella Charlotte Amelia Mia Claire Camille Chloe Juliette Petra Sabine Monika Ursula Katharina Johanna Lena "
    "Isabel Ana Rosa Pilar Beatriz Francesca Giulia Chiara Paola Astrid Karin Helena Eva Jane Helen Ruth Lucy Fatima Aisha Priya",
    "latin_m": "John William Richard Joseph Charles Christopher Matthew Anthony Donald Steven Stephen Andrew Paul Joshua Kenneth Kevin Brian George Timothy Ronald "
    "Jason Edward Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Jack Dennis Jerry Tyler "
    "Aaron Jose Adam Nathan Henry Zachary Douglas Peter Kyle Noah Ethan Jeremy Walter Keith Roger Terry Sean Gerald Carl Arthur Lawrence Dylan Jesse Bryan "
    "Hans Klaus Jürgen Wolfgang Stefan Andreas Markus Sebastian Philipp Jean Jacques François Louis Antoine Nicolas Juan Luis Miguel Javier Antonio Francisco "
    "Alejandro Giovanni Marco Luca Matteo Giuseppe Erik Lars Sven Simon Tom Mohammed Ahmed Ali Omar Raj",
    "cyrillic_f": "Екатерина Анастасия Дарья Юлия Людмила Галина Валентина Нина Оксана Виктория Ксения Евгения Александра Полина Алина Маргарита Лариса Тамара Софья",
    "cyrillic_m": "Александр Владимир Дмитро Виктор Юрий Игорь Олег Борис Максим Артём Артем Роман Константин Антон Денис Кирилл Никита Евгений Василий Григорий Пётр Петр "
    "Фёдор Степан Георгий Леонид Анатолий Валерий Вячеслав Станислав Илья Егор",
    "greek_f": "Αικατερίνη Ευαγγελία Αναστασία Παναγιώτα Γεωργία Χριστίνα Αγγελική Κωνσταντίνα Ειρήνη Αλεξάνδρα Φωτεινή Ευγενία Παρασκευή Ζωή Δέσποινα",
    "greek_m": "Γεώργιος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος Βασίλης Βασίλειος Αθανάσιος Θανάσης Σπύρος Ανδρέας Πέτρος Στέφανος Θεόδωρος Αντώνης Ηλίας Μάριος Στέλιος Παύλος",
}
# Syllables of invented family names by script.
SYLLABLES = {
    "latin": "ba bel cor dan fer gar hol kes lan mor nel par ros sal tor ven",
    "cyrillic": "ба вел гор дан жер зал кол лан мор нел пар рос сал тор фер чан",
    "greek": "βα γελ δορ ζαν θερ καλ λορ μαν νελ παρ ροσ σαλ τορ φερ χαν ψελ",
}
NUMBERS = {
    # Only from the start of a run of such characters, or a long one would be read again from each of its parts.
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    # Before phone numbers, which may look like the first groups of a card number.
    "card": r"\d{4}(?:[ -]?\d{4}){3}(?!\d)|\d{13,19}(?!\d)|\d{4}[ -]\d{6}[ -]\d{4,5}(?!\d)|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,3}(?!\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)|\+\d{1,3}(?:[ ]?\(0\))?(?:[ ./-]?\d{2,4}){2,5}(?!\d)"
    r"|(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)|\(0\d{1,4}\)[ ]?\d{3,8}(?:[ -]\d{2,5})?(?!\d)"
    r"|0\d{1,4}[ /-]\d{5,8}(?!\d)|0\d{2,4}[ /-]\d{3,4}[ -]\d{3,4}(?!\d)|0\d{1,3}[ /]\d{3}[ ]\d{2}[ ]\d{2}(?!\d)|0\d(?:[ .]\d{2}){4}(?!\d)|0\d{8,11}(?!\d)",
}
#: A country code, or the 1 before a North American number.
COUNTRY = r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|1(?=[ .-]))"


def names(kind: str) -> str:
    """A pattern for the given names of a kind, by first letter, so that most words fail at once."""
    letters: dict[str, set[str]] = {}
    for name in f"{GIVEN[kind]} {KNOWN.get(kind, '')}".split():
        letters.setdefault(name[0], set()).add(name[1:])
    return "(?:" + "|".join(f"{x}(?:{'|'.join(sorted(rest))})" for x, rest in sorted(letters.items())) + ")"


# Possessive repeats keep Java's matcher from recursing once per part of a long name.
WORD = r"(?:[OD]['’])?\p{Lu}\p{Ll}\p{L}*+(?:['’-]\p{Lu}\p{L}++)*+(?!\p{L})"
PARTICLES = r"(?:(?:van|von|de|del|della|di|da|dos|der|den|la|le) ){0,3}"
FAMILY = PARTICLES + WORD
PATRONYMIC = r"\p{Lu}\p{Ll}+(?:вич|вна|чна)"


def full_name(kind: str) -> str:
    """A given name counts if a family name follows, also after initials and further given names."""
    given = names(kind)
    return rf"{given}(?:-\p{{Lu}}\p{{Ll}}+)?(?: (?:\p{{Lu}}\.|{PATRONYMIC}|{given}(?!\p{{L}}))){{0,2}} {FAMILY}"


PATTERNS = NUMBERS | {kind: full_name(kind) for kind in GIVEN}
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Doctor|Herr|Frau|Monsieur|Madame|Señor|Señora|господин|госпожа|доктор|профессор|г-н|г-жа|κύριος|κύριε|κυρία"
#: After a title or an introduction any capitalised words are a name.
TITLED = rf"(?<=(?:{TITLES}|name is)\.? )(?!(?:{TITLES})(?!\p{{L}}))(?:\p{{Lu}}\p{{Ll}}+ )?{FAMILY}"
#: Entities begin where no word or number goes on, which most places fail at once.
ENTITIES = "|".join(f"(?:{p})" for p in [*PATTERNS.values(), TITLED])
ANY = rf"(?<![\p{{L}}\p{{N}}])(?:{ENTITIES})"
#: Also single capitalised words, which may be a part of a name.
MENTIONS = rf"(?<![\p{{L}}\p{{N}}])(?:{ENTITIES}|{WORD}(?![\p{{L}}\p{{N}}._%+'’-]{{0,64}}+@))"


def identity(entity: Column) -> Column:
    """What all spellings of an entity share: a lower-case address, or a number's digits without country code and leading 0."""
    digits = F.regexp_replace(F.regexp_replace(F.regexp_replace(entity, COUNTRY, ""), r"\D", ""), "^0", "")
    return (
        F.when(entity.contains("@"), F.lower(entity)).when(entity.rlike(rf"^(?:{NUMBERS['ip']})$") | entity.rlike(r"^\p{L}"), entity)
        .otherwise(digits)
    )


def laid_out(entity: Column, number: Column) -> Column:
    """The digits of ``number`` in the layout of ``entity``, which keeps what it has before them, such as a country code."""
    own = F.regexp_replace(entity, r"\D", "")
    digits = F.concat(F.substring(own, F.lit(1), F.length(own) - F.length(number)), number)

    def digit(c: Column, i: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), r"\D", ""))
        return F.when(c.rlike(r"\d"), F.substring(digits, place, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(entity, ""), digit), "")


def plausible(entity: Column) -> Column:
    """False for a long number that is no card number: not of 16 digits, and with a wrong check digit."""
    digits = F.regexp_replace(entity, r"\D", "")
    return ~entity.rlike(rf"^(?:{NUMBERS['card']})$") | entity.rlike(rf"^(?:{NUMBERS['phone']})$") | (F.length(digits) == 16) | F.call_function("luhn_check", digits)


def drawn(key: str, entity: Column, attempt: Column, place: int) -> Column:
    """A non-negative number that depends on the key, the entity, the attempt and the place it is used at."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), entity, attempt.cast("string"), F.lit(str(place))), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def pick(words: str, number: Column) -> Column:
    options = words.split()
    return F.element_at(F.array(*map(F.lit, options)), (number % len(options) + 1).cast("int"))


def more_syllables(syllables: str, key: str, entity: Column, attempt: Column) -> Column:
    """One more syllable for every four attempts, so that names never run out."""
    count = (attempt / 4).cast("int")
    drawn_ones = F.transform(F.sequence(F.lit(1), count), lambda i: pick(syllables, drawn(key, entity, attempt * 1000 + i, 5)))
    return F.when(count > 0, F.array_join(drawn_ones, "")).otherwise("")


def with_check_digit(number: Column) -> Column:
    """``number`` with its last digit changed so that it passes the check for card numbers."""
    body = F.substring(number, F.lit(1), F.length(number) - 1)
    digits = F.array(*(F.lit(str(d)) for d in range(10)))
    return F.element_at(F.filter(F.transform(digits, lambda d: F.concat(body, d)), lambda n: F.call_function("luhn_check", n)), 1)


def surrogate(key: str, kind: Column, entity: Column, attempt: Column) -> Column:
    """The replacement for an entity at the given attempt."""
    digits = F.concat(*(F.lpad((drawn(key, entity, attempt, i) % 10**12).cast("string"), 12, "0") for i in range(3)))
    fixed = F.length(F.regexp_extract(entity, r"^\+\d{1,3}", 0))  # a phone number keeps its country code
    layout = F.transform(
        F.split(entity, ""), lambda c, i: F.when(c.rlike(r"\d") & (i >= fixed), F.substring(digits, (i % 36 + 1).cast("int"), F.lit(1))).otherwise(c)
    )
    octets = [drawn(key, entity, attempt, i) % 254 + 1 for i in range(4)]
    letters = F.translate(F.substring(F.sha2(F.concat_ws("\x1f", F.lit(key), entity, attempt.cast("string")), 256), 1, 14), "0123456789", "ghijkmnpqr")
    out = (
        F.when(kind == "email", F.concat(letters, F.lit("@mail.example.org")))
        .when(kind == "ip", F.concat_ws(".", *(o.cast("string") for o in octets)))
    )
    for name, given in GIVEN.items():
        syllables = SYLLABLES[name.split("_")[0]]
        family = F.initcap(F.concat(*(pick(syllables, drawn(key, entity, attempt, i)) for i in range(1, 5))))
        more = more_syllables(syllables, key, entity, attempt)
        out = out.when(kind == name, F.concat(pick(given, drawn(key, entity, attempt, 0)), F.lit(" "), family, more))
    for script, syllables in SYLLABLES.items():
        more = more_syllables(syllables, key, entity, attempt)
        family = F.initcap(F.concat(*(pick(syllables, drawn(key, entity, attempt, i)) for i in range(1, 5)), more))
        given = pick(f"{GIVEN[f'{script}_f']} {GIVEN[f'{script}_m']}", drawn(key, entity, attempt, 0))
        out = out.when(kind == script, F.when(entity.contains(" "), F.concat(given, F.lit(" "), family)).otherwise(family))
    number = F.array_join(layout, "")
    is_valid_card = (kind == "card") & entity.rlike(r"^\d+$") & F.call_function("luhn_check", entity)
    return out.when(is_valid_card, with_check_digit(number)).otherwise(number)


def kind_of(entity: Column) -> Column:
    out = F.when(F.lit(False), "")
    for kind, pattern in PATTERNS.items():
        out = out.when(entity.rlike(f"^(?:{pattern})$"), kind)
    for script, letters in (("cyrillic", r"^\p{IsCyrillic}"), ("greek", r"^\p{IsGreek}"), ("latin", r"^\p{L}")):
        out = out.when(entity.rlike(letters), script)
    return out.otherwise("card")


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``(entity, surrogate)`` for distinct ``entities``, without clashes.

    Of entities that draw the same surrogate the smallest keeps it; the others,
    and all that drew a real entity, draw again.
    """
    named = entities.withColumn("kind", kind_of(F.col("entity"))).withColumn("attempt", F.lit(0))
    given = tables.stored(named.withColumn("surrogate", surrogate(key, F.col("kind"), F.col("entity"), F.col("attempt"))), "surrogates")
    while True:
        holders = given.groupBy("surrogate").agg(F.min("entity").alias("holder"), F.count("*").alias("n"))
        real = given.select(F.col("entity").alias("surrogate"))
        clashes = (
            given.join(holders.where("n > 1"), "surrogate").where("entity != holder").select("entity")
            .union(given.join(real, "surrogate", "left_semi").select("entity")).distinct()
        )
        clashes = tables.stored(clashes, "clashes")
        if clashes.isEmpty():
            return given.select("entity", "surrogate")
        again = given.join(clashes, "entity", "left_semi").withColumn("attempt", F.col("attempt") + 1)
        again = again.withColumn("surrogate", surrogate(key, F.col("kind"), F.col("entity"), F.col("attempt")))
        given = tables.stored(given.join(clashes, "entity", "left_anti").union(again.select(given.columns)), "surrogates")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and ``n_replaced``, the number of replacements.

    A null text stays null and has none. Rows that share a doc_id are told apart
    by their text.
    """
    row = F.xxhash64("doc_id", "text")
    found = docs.select(row.alias("_row"), F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ANY), 0))).alias("spelling")).distinct()
    found = tables.stored(found.where(plausible(F.col("spelling"))).withColumn("entity", identity(F.col("spelling"))), "entities")
    given = surrogates(found.select("entity").distinct(), key)
    is_name = F.col("spelling").rlike(r"^\p{L}[^@]*$")
    is_number = ~is_name & ~F.col("entity").contains("@") & ~F.col("entity").contains(".")
    put_in = F.when(is_number, laid_out(F.col("spelling"), F.col("surrogate"))).otherwise(F.col("surrogate"))
    # The parts of a full name come first, so that a family name after a title follows it too.
    given_name, family = r"^(\S+) ", r"^\S+ (.+)$"
    patterns = {r"^(\p{Lu}\S*) ": given_name, rf"^(.+?) {FAMILY}$": given_name, rf" ({FAMILY})$": family, rf" ({WORD})$": family}
    parts = [
        F.struct(F.regexp_extract("spelling", p, 1).alias("spelling"), F.lit(0).alias("order"), F.regexp_extract("surrogate", q, 1).alias("surrogate"))
        for p, q in patterns.items()
    ]
    whole = F.struct("spelling", F.lit(1).alias("order"), put_in.alias("surrogate"))
    spellings = F.when(is_name & F.col("spelling").contains(" "), F.array(whole, *parts)).otherwise(F.array(whole))
    known = (
        found.join(given, "entity").select("_row", F.inline(spellings)).groupBy("_row", "spelling").agg(F.min(F.struct("order", "surrogate")).alias("best"))
        .groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct("spelling", "best.surrogate"))).alias("_known"))
    )
    has_any = F.col("_known").isNotNull()
    put = F.transform("_entities", lambda e, i: F.concat(F.coalesce(F.try_element_at(F.col("_known"), e), e), F.element_at(F.col("_gaps"), i + 2)))
    # Columns of ``docs`` can have any names, so they travel in a struct.
    kept = docs.select(row.alias("_row"), "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"))
    put_in_place = (
        kept.join(known, "_row", "left")
        .withColumn("_entities", F.when(has_any, F.regexp_extract_all("text", F.lit(MENTIONS), 0)))
        .withColumn("_gaps", F.when(has_any, F.split("text", MENTIONS, -1)))
        .withColumn("n_replaced", F.when(has_any, F.size(F.filter("_entities", lambda e: F.map_contains_key("_known", e)))).otherwise(0))
        .withColumn("text", F.when(has_any, F.concat(F.element_at("_gaps", 1), F.array_join(put, ""))).otherwise(F.col("text")))
    )
    return put_in_place.select(
        *(F.col("text") if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns if c != "n_replaced"), "n_replaced"
    )


#: Session setting with the secret that surrogates are drawn by.
KEY_SETTING = "spark.ledgerlens.surrogateKey"


def documents_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table without private data.

    The key is read from the session setting ``spark.ledgerlens.surrogateKey``.
    Without it every run draws a key of its own, and surrogates differ between runs.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)
    return with_surrogates(tables.read(spark, root, "documents"), key).select("doc_id", "text", "n_replaced")
