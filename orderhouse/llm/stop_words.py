"""Stop words, which are frequent in prose and rare in menus, lists and junk text."""

# The most common articles, conjunctions, prepositions, pronouns and auxiliaries per language.
_BY_LANGUAGE = {
    "en": """a about after all also an and are as at be been but by can for from had has have he her
        his i if in into is it its more not of on one or our she so than that the their there they
        this to was we were what when which who will with would you your""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer
        er es für hat ich im in ist mit nach nicht noch oder sich sie sind um und von war wie wir
        wird zu zum zur""",
    "fr": """à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous
        on ou par pas plus pour que qui sa se son sont sur un une vous""",
    "es": """a al como con de del el en es esta este fue ha la las le lo los más no o para pero por
        que se si sin sobre son su sus un una y ya""",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
