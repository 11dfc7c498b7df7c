"""Entity types for PII and secrets, and the Spark regular expressions that detect them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NamePools = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender. Pass longer lists to improve recall.
GIVEN_NAMES: NamePools = {
    (
        "latin",
        "female",
    ): """Alice Amanda Anna Barbara Camille Carmen Charlotte Claudia Elizabeth
        Emily Emma Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lucía
        Margaret Maria Marie Mary Monika Olivia Patricia Sarah Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Andreas Antonio Carlos Charles Daniel David François George Hans Jacques
        James Javier John José Joseph Juan Klaus Lukas Matthew Michael Miguel Nicolas Paul Peter
        Pierre Richard Robert Stefan Steven Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
# Honorifics that precede a name. Abbreviated titles may end in a period.
SHORT_TITLES = ("Dr", "Mlle", "Mme", "Mr", "Mrs", "Ms", "Prof", "Sr", "Sra")
LONG_TITLES = ("Frau", "Herr", "Madame", "Monsieur", "Señor", "Señora")
# In caseless scripts, names are detected only by an honorific. It precedes the name in Arabic,
# Hebrew and Hindi. In Chinese and Korean it follows a name that starts with a common surname.
CASELESS_TITLES = ("السيد", "السيدة", "מר", "גברת", "श्री", "श्रीमती")
CHINESE_TITLES = ("先生", "女士", "小姐")
CHINESE_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林"
KOREAN_TITLES = ("씨", "님")
KOREAN_SURNAMES = "김이박최정강조윤장임"
# Street suffixes used in English addresses.
STREET_TYPES = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St".split()
# Gendered suffixes of Slavic and Greek surnames.
GENDER_ENDINGS = "ова ева ина ская ов ев ин ский ová ska ski ος ου ης ας".split()

# Caseless scripts may not delimit words with spaces, so their letters can be adjacent to an entity.
_WORD = r"\p{Lu}\p{Ll}0-9"
# Entities must end at a word boundary, except that a login ends at the @ before its host.
_START = rf"(?<![{_WORD}])"
_END = rf"(?!(?<!@)[{_WORD}])"
# Hebrew, Arabic and Devanagari: caseless scripts that do delimit words with spaces.
_CASELESS = r"[\u05D0-\u05EA\u0621-\u065F\u0900-\u0963]"
_NAME = r"\p{Lu}(?:'\p{Lu})?\p{Ll}[\p{Lu}\p{Ll}]{0,30}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_WORD = "password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key"
_SECRET_LABEL = rf"""(?i:{_SECRET_WORD})["']? {{0,3}}"""
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|sk-|[sp]k_(?:live|test)_|xox[abprs]-)"
_KEY_FENCE = "-----(?:BEGIN|END) [A-Z ]{0,32}PRIVATE KEY-----"
_STREET_TYPE = f" (?:{'|'.join(STREET_TYPES)})"
_HEX = "[0-9A-Fa-f]"
_ALPHANUMERIC = "[0-9A-Za-z]"


@dataclass(frozen=True)
class EntityType:
    """An entity type. Its non-sensitive prefix (``lead``) and suffix (``tail``) are preserved.

    Only the ``significant`` characters between them identify the entity, so the same number with
    different punctuation is the same entity. Quantifiers are unbounded only at the end of a match,
    which keeps matching linear in the length of the text.
    """

    name: str
    pattern: str
    lead: str = ""
    tail: str = ""
    significant: str = "(?s)."
    case_matters: bool = False


STRUCTURED_ENTITY_TYPES = (
    EntityType(
        "email",
        rf"[{_WORD}][{_WORD}._%+-]{{0,127}}+@"
        rf"(?:[{_WORD}-]{{1,63}}+\.){{1,8}}[\p{{Lu}}\p{{Ll}}]{{2,24}}",
        tail=r"\.\p{L}+",
    ),
    EntityType(
        "secret",
        rf"""{_SECRET_LABEL}(?:=|:(?= {{0,3}}\S{{0,64}}\d)) {{0,3}}["']?\w[^\s"']{{4,}}\w"""
        rf"|{_KEY_PREFIX}(?=[\w-]{{0,64}}[\dA-Z])[\w-]{{16,}}"
        r"|Bearer (?=[\w.-]{0,64}[\dA-Z])\w[\w.~+/-]{14,}\w"
        r"|eyJ[\w-]{8,1024}+\.[\w-]{8,16384}+\.[\w-]{8,}"
        rf"""|["']{_HEX}{{32,128}}["']""",
        lead=rf"""(?:{_SECRET_LABEL}[=:] {{0,3}})?["']?(?:Bearer )?(?:{_KEY_PREFIX}|eyJ)?""",
        tail="""["']""",
        case_matters=True,
    ),
    EntityType(
        "private_key",
        rf"{_KEY_FENCE}(?:\s|\\[rn]){{0,32}}{_ALPHANUMERIC}[\w+/=\s\\]{{32,16384}}+{_KEY_FENCE}",
        lead=_KEY_FENCE,
        tail=_KEY_FENCE,
        significant=rf"(?<!\\){_ALPHANUMERIC}",
        case_matters=True,
    ),
    EntityType(
        "login",
        r"[a-z][a-z\d+]{1,15}+://[\w.%-]{1,64}+:[^\s/@]{1,256}+@",
        lead=r"[a-z\d+]+://",
        tail="@",
        case_matters=True,
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){1,2}(?: ?\d{4}){2,5}(?: ?\d{1,3})?",
        lead=r"[A-Z]{2}\d\d",
        significant=_ALPHANUMERIC,
        case_matters=True,
    ),
    EntityType(
        "card",
        r"(?!(?:19|20)\d\d[ -](?:19|20))\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
        significant=_ALPHANUMERIC,
    ),
    EntityType("national_id", r"\d{3}-\d\d-\d{4}", significant=_ALPHANUMERIC),
    EntityType("ip_address", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityType(
        "ipv6_address",
        rf"{_HEX}{{4}}:(?:(?:{_HEX}{{1,4}}:){{6}}{_HEX}{{1,4}}"
        rf"|(?:{_HEX}{{1,4}}:){{0,5}}(?::{_HEX}{{1,4}}){{1,6}})",
        lead=f"{_HEX}{{4}}:",
    ),
    EntityType("mac_address", rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}"),
    EntityType(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ \p{Punct}]{0,4}|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ ()-]{0,2}\d){7,14}",
        lead=r"\+(?:\d{1,3}(?=\D)|[17]|\d\d)",
        significant=_ALPHANUMERIC,
    ),
    EntityType(
        "street_address",
        rf"(?!(?:19|20)\d\d )[1-9]\d{{0,4}}(?: {_NAME}){{1,3}}{_STREET_TYPE}",
        tail=_STREET_TYPE,
    ),
)
GIVEN_NAME = EntityType("given_name", _NAME)
SURNAME = EntityType("surname", _NAME, tail=f"(?<=..)(?:{'|'.join(GENDER_ENDINGS)})")
ENTITY_TYPES = (*STRUCTURED_ENTITY_TYPES, GIVEN_NAME, SURNAME)


def extract_names(text: Column, pools: NamePools) -> Column:
    """Extract the distinct words of person names detected by a title or a known given name."""
    title = rf"(?:(?:{'|'.join(SHORT_TITLES)})\.?|{'|'.join(LONG_TITLES)})"
    given_name = "|".join(rf"\Q{name}\E" for name in all_names(pools)) or "(?!)"
    full_name = (
        rf"(?=\p{{Lu}}){_START}(?:(?:{title}|{given_name}) ){{1,4}}{_NAME}(?:-{_NAME})?"
    )
    titled_name = (
        rf"(?=\p{{Lu}}){_START}(?:{title} ){{1,3}}{_NAME}(?:[ -]{_NAME}){{0,2}}"
    )
    matches = F.regexp_extract_all(
        text, F.lit(f"(?:{titled_name}|{full_name}){_END}"), 0
    )
    words = F.regexp_extract_all(F.array_join(matches, " "), F.lit(_NAME), 0)
    titles = F.lit([*SHORT_TITLES, *LONG_TITLES, *CASELESS_TITLES])
    return F.array_except(F.concat(words, _extract_caseless_names(text)), titles)


def mention_pattern(names: Column) -> Column:
    """Build a per-row regex matching any structured entity or any occurrence of ``names``."""
    structured = "|".join(t.pattern for t in STRUCTURED_ENTITY_TYPES)
    return F.concat(
        F.lit(f"{_START}(?:{structured}|(?<!{_CASELESS})(?:"),
        F.concat_ws("|", F.lit("(?!)"), names),
        F.lit(f")(?!{_CASELESS})){_END}"),
    )


def classify_mention(mention: Column, pools: NamePools) -> Column:
    """Return the entity type name for a match of ``mention_pattern``."""
    structured_cases = (
        F.when(mention.rlike(f"^(?:{t.pattern})$"), t.name)
        for t in STRUCTURED_ENTITY_TYPES
    )
    given_name_case = F.when(mention.isin(all_names(pools)), GIVEN_NAME.name)
    return F.coalesce(*structured_cases, given_name_case, F.lit(SURNAME.name))


def split_mention(mention: Column, entity_type: Column) -> dict[str, Column]:
    """Split a mention into ``lead``, ``body`` and ``tail`` columns."""
    pattern = _lookup_by_entity_type(
        entity_type,
        {t.name: f"(?s)^({t.lead})?(.+?)({t.tail})?$" for t in ENTITY_TYPES},
    )
    return {
        name: F.regexp_extract_all(mention, pattern, group)[0]
        for group, name in enumerate(("lead", "body", "tail"), 1)
    }


def significant_char_pattern(entity_type: Column) -> Column:
    """Return the regex that matches a single identifying character for the entity type."""
    return _lookup_by_entity_type(
        entity_type, {t.name: t.significant for t in ENTITY_TYPES}
    )


def normalize_identity(body: Column, entity_type: Column) -> Column:
    """Normalize a mention's body to the canonical key shared by all mentions of the entity."""
    characters = F.array_join(
        F.regexp_extract_all(body, significant_char_pattern(entity_type), 0), ""
    )
    is_case_sensitive = entity_type.isin(
        [t.name for t in ENTITY_TYPES if t.case_matters]
    )
    return F.when(is_case_sensitive, characters).otherwise(F.lower(characters))


def all_names(pools: NamePools) -> list[str]:
    """Flatten the given name pools. Names must be unique, with at least two per pool."""
    names = [name for pool in pools.values() for name in pool]
    has_duplicates = len({name.lower() for name in names}) < len(names)
    if has_duplicates or any(len(pool) < 2 for pool in pools.values()):
        raise ValueError(
            "Every pool needs two names or more, and no name may be listed twice"
        )
    return names


def _extract_caseless_names(text: Column) -> Column:
    after_title = (
        f"(?<=(?<!{_CASELESS})(?:{'|'.join(CASELESS_TITLES)}) ){_CASELESS}{{2,}}"
    )
    chinese = rf"[{CHINESE_SURNAMES}]\p{{IsHan}}{{1,2}}(?=(?:{'|'.join(CHINESE_TITLES)})(?!们))"
    korean = rf"(?<![가-힣])[{KOREAN_SURNAMES}][가-힣]{{2}}(?= ?(?:{'|'.join(KOREAN_TITLES)}))"
    pattern = F.lit(rf"(?=\p{{Lo}})(?:{after_title}|{chinese}|{korean})")
    # Sort descending so that regex alternation tries a name before any of its prefixes.
    return F.sort_array(F.regexp_extract_all(text, pattern, 0), asc=False)


def _lookup_by_entity_type(entity_type: Column, values: Mapping[str, str]) -> Column:
    return F.create_map(*(F.lit(part) for pair in values.items() for part in pair))[
        entity_type
    ]
