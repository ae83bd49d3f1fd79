"""Replacing personal data by surrogates of the same kind, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import stored

#: A word of a name, with inner capitals, hyphens and apostrophes but no "'s"; a
#: title; an initial; and what may stand before a family name.
_WORD = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-](?!(?:s|d|ll|ve|re|m)(?!\p{L}))[\p{L}\p{M}]++)*+"
_TITLE = "Mrs?|Ms|Miss|Dr|Г-н|Г-жа"
_INITIAL = r"\p{Lu}\."
_BEFORE_FAMILY = r"(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|ten|ter|bin|ibn|al|el) )*+"
#: Patterns by kind; where several match at a place, the first one counts.
PATTERNS = {
    "email": r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++@[\p{L}\p{M}\p{N}-]+(?:\.[\p{L}\p{M}\p{N}-]+)+",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "card": r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]\d{3}[ .-]\d{4}(?!\w)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\w)",
    "secret": r"(?<!\w)(?:[0-9a-f]{32,128}|AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9]{20,64})(?!\w)",
    "name": rf"(?<!\w)(?:{_TITLE})\.? (?:(?:{_INITIAL} ?)*+{_BEFORE_FAMILY}{_WORD}|{_INITIAL}(?: ?{_INITIAL})*+)"
            rf"(?: (?!(?:{_TITLE})(?!\p{{L}}))(?:{_INITIAL} ?)*+{_BEFORE_FAMILY}(?!\p{{Lu}}(?![\p{{L}}\p{{M}}'’-])){_WORD})*+",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Given names by script and gender; a title tells the gender, Dr. fits both.
GIVEN_NAMES = {
    ("latin", "f"): "Alice Anna Clara Diana Elena Emma Grace Helen Irene Julia Laura Maria Nora Olivia Paula Rosa Sarah Sofia Teresa Vera",
    ("latin", "m"): "Adam Alan Brian Carl Daniel David Edward Felix George Henry Ivan James Kevin Louis Martin Oscar Peter Robert Simon Victor",
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Лидия Мария Нина Ольга Софья",
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Иван Кирилл Максим Олег Павел",
}
_SYLLABLES = {"latin": "ba be bo da de do fa ga ka ke la le lo ma me mo na ne ro ta".split(),
              "cyrillic": "ба бе бо да де до за ка ке ко ла ле ло ма ме мо на не ро та".split()}
#: Letters that are replaced by others of their group.
_LETTERS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "абвгдежзийклмнопрстуфхцчшщэюя",
            "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЭЮЯ", "αβγδεζηθικλμνξοπρστυφχψω", "àâäçèéêëíîïñóôöùúûü", "0123456789")
#: Letters for all others, by the first pattern that fits.
_OTHER_LETTERS = {
    r"\p{N}": "0123456789", r"\p{IsHan}": "".join(map(chr, range(0x4E00, 0x4F00))), r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてとなにぬねの",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテトナニヌネノ", r"\p{IsHangul}": "".join(map(chr, range(0xAC00, 0xD7A4, 28))),
    r"\p{IsArabic}": "".join(map(chr, range(0x628, 0x63B))), r"\p{IsHebrew}": "".join(map(chr, range(0x5D0, 0x5EB))),
    r"\p{IsDevanagari}": "".join(map(chr, range(0x915, 0x929))), r"\p{IsCyrillic}": _LETTERS[2], r"\p{IsGreek}": _LETTERS[4],
    r"\p{Lu}": _LETTERS[1], r"[\p{L}\p{M}]": _LETTERS[0],
}


def _number(digest: Column, at: Column | int, below: int) -> Column:
    """A number from a place of a digest's 128 hexadecimal digits, taken in a circle."""
    start = (F.lit(at) if isinstance(at, int) else at) * 3 % 125 + 1
    return (F.conv(F.substr(digest, start.cast("int"), F.lit(4)), 16, 10).cast("int") % below).cast("int")


def _pick(choices: list[str] | str, n: Column) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in choices]), n + 1)


def _same_form(text: Column, digest: Column) -> Column:
    """Each letter and digit replaced by one of its group or script, the rest as it is."""
    def one(c: Column, at: Column) -> Column:
        out = c
        for pattern, group in reversed(_OTHER_LETTERS.items()):
            out = F.when(c.rlike(pattern), F.substr(F.lit(group), _number(digest, at, len(group)) + 1, F.lit(1))).otherwise(out)
        for group in _LETTERS:
            letters = F.lit(group)
            out = F.when(F.instr(letters, c) > 0, F.substr(letters, _number(digest, at, len(group)) + 1, F.lit(1))).otherwise(out)
        return out
    return F.array_join(F.transform(F.split(text, ""), one), "")


def _card(text: Column, digest: Column) -> Column:
    """Digits replaced but for the first, and the last so that the sum checks out."""
    body = F.concat(F.substr(text, F.lit(1), F.lit(1)), _same_form(F.expr("substr(value, 2, length(value) - 2)"), digest))
    digits = F.reverse(F.split(F.regexp_replace(body, "[^0-9]", ""), ""))
    doubled = F.transform(digits, lambda d, at: F.when(at % 2 == 1, d.cast("int")).when(d.cast("int") > 4, 2 * d.cast("int") - 9).otherwise(2 * d.cast("int")))
    return F.concat(body, F.pmod(-F.aggregate(doubled, F.lit(0), lambda a, b: a + b), F.lit(10)).cast("string"))


def _in_script(text: Column, of_script: Callable[[str], Column]) -> Column:
    return F.when(text.rlike(r"\p{IsCyrillic}"), of_script("cyrillic")).otherwise(of_script("latin"))


def _made_up(digest: Column, script: str, syllables: int) -> Column:
    return F.initcap(F.concat(*[_pick(_SYLLABLES[script], _number(digest, k, 20)) for k in range(1, syllables + 1)]))


def _name(text: Column, family: Column, digest: Column, attempt: int) -> Column:
    """The title, a given name of its gender if there was one, and the surrogate of
    the family name. Later attempts add a middle name."""
    def given(script: str) -> Column:
        women, men = (GIVEN_NAMES[script, gender].split() for gender in "fm")
        first = F.when(text.rlike("^(Mrs|Ms|Miss|Г-жа)"), _pick(women, _number(digest, 0, len(women)))).when(
            text.rlike("^(Mr|Г-н)"), _pick(men, _number(digest, 0, len(men)))).otherwise(_pick(women + men, _number(digest, 0, len(women + men))))
        return F.concat(first, F.lit(" "), *([_made_up(digest, script, 2 + attempt), F.lit(" ")] if attempt else []))
    title = F.regexp_extract(text, r"^\S+ ", 0)
    alone = F.concat(title, F.col("family")) == text
    return F.concat(title, F.when(alone, "").otherwise(_in_script(F.col("family"), given)), family)


def _surrogate(key: str, attempt: int) -> Column:
    """The surrogate of ``value``, an entity of ``kind``, at an attempt. Short
    addresses have few surrogates of their form, so each attempt adds a character."""
    value, digest = F.col("value"), F.col("digest")
    domain = F.sha2(F.concat(F.lit(key), F.substring_index(value, "@", -1)), 512)
    email = F.concat(_same_form(F.substring_index(value, "@", 1), digest), F.substr(digest, F.lit(1), F.lit(attempt)), F.lit("@"),
                     _same_form(F.regexp_replace(F.substring_index(value, "@", -1), r"\.[^.]*$", ""), domain), F.lit(".example"))
    secret = F.when(value.rlike("^[0-9a-f]+$"), F.substr(digest, F.lit(1), F.length(value))).otherwise(
        F.concat(F.regexp_extract(value, "^(AKIA|gh._|sk-)", 0), _same_form(F.regexp_replace(value, "^(AKIA|gh._|sk-)", ""), digest)))
    phone = F.concat(F.regexp_extract(value, r"^\+\d{1,3}(?=\D)", 0), _same_form(F.regexp_replace(value, r"^\+\d{1,3}(?=\D)", ""), digest))
    return (F.when(F.col("kind") == "email", email)
            .when(F.col("kind") == "ip", F.concat_ws(".", *[(_number(digest, k, 254) + 1).cast("string") for k in range(4)]))
            .when(F.col("kind") == "card", _card(value, digest)).when(F.col("kind") == "name", _name(value, F.col("family_surrogate"), digest, attempt))
            .when(F.col("kind") == "family", _in_script(value, lambda script: _made_up(digest, script, 5 + attempt)))
            .when(F.col("kind") == "secret", secret).when(F.col("kind") == "phone", phone).otherwise(_same_form(value, digest)))


def _settled(values: DataFrame, key: str) -> DataFrame:
    """``value`` and ``surrogate``, no two alike. Entities whose surrogate another
    one has, or which is itself an entity, try again."""
    left, done, attempt = values, values.select("value", F.col("value").alias("surrogate")).limit(0), 0
    while True:
        tried = stored(left.withColumn("digest", F.sha2(F.concat_ws("|", F.lit(key), F.lit(attempt), "kind", "value"), 512))
                       .withColumn("surrogate", _surrogate(key, attempt)).drop("digest"), "surrogates")
        taken = values.select(F.col("value").alias("surrogate")).union(done.select("surrogate"))
        best = tried.groupBy("surrogate").agg(F.min("value").alias("value")).join(taken, "surrogate", "left_anti")
        done = stored(done.union(best.select("value", "surrogate")), "surrogates")
        left = tried.join(done, "value", "left_anti").select(*values.columns)
        if left.isEmpty():
            return done
        attempt += 1


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """``value`` and ``surrogate`` for distinct entities, no two alike.

    A surrogate depends on ``key``, the entity and an attempt. Family names get
    theirs first, so that all names with one family name share it.
    """
    kind = F.lit("name")
    for name, pattern in reversed(list(PATTERNS.items())[:-1]):
        kind = F.when(F.col("value").rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    family = F.when(F.col("kind") == "name", F.regexp_extract("value", rf"(?<=[ .]){_BEFORE_FAMILY}(?:{_WORD}|{_INITIAL})$", 0))
    entities = stored(values.select("value", kind.alias("kind")).withColumn("family", family), "entities")
    families = entities.where("family IS NOT NULL").select(F.col("family").alias("value"), F.lit("family").alias("kind"),
                                                           "family", F.lit(None).cast("string").alias("family_surrogate")).distinct()
    of_families = _settled(families, key).select(F.col("value").alias("family"), F.col("surrogate").alias("family_surrogate"))
    return _settled(entities.join(of_families, "family", "left").select("value", "kind", "family", "family_surrogate"), key)


def replace_private(docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, ``text`` with surrogates for personal data, and ``n_replaced``.

    Equal entities get equal surrogates in all texts, different ones different
    surrogates. Letters keep their script and case, numbers their separators,
    cards a valid sum, names their title and gender; names with one family name
    share its surrogate. Mail goes to reserved domains. A null text stays null. Equal texts are worked on once.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    has = F.coalesce(F.col("text").rlike(_ANY), F.lit(False))
    private = stored(rows.where(has).withColumn("digest", F.sha2(F.col("text").cast("binary"), 256)), "private")
    found = stored(private.select("digest", F.regexp_extract_all("text", F.lit(_ANY), 0).alias("values"))
                   .groupBy("digest").agg(F.first("values").alias("values")).select("digest", F.posexplode("values").alias("at", "value")), "entities")
    known = surrogates(found.select("value").distinct(), key)
    by_text = (found.join(known, "value").groupBy("digest")
               .agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "surrogate"))), lambda x: x["surrogate"]).alias("surrogates")))
    between = F.split("text", _ANY, -1)
    text = F.array_join(F.zip_with(between, "surrogates", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return (private.join(by_text, "digest").select("id", text.alias("text"), F.size("surrogates").cast("long").alias("n_replaced"))
            .union(rows.where(~has).select("id", "text", F.lit(0).cast("long")))).withColumnRenamed("id", id_column)
