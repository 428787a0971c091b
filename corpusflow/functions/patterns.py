"""Regular expressions shared by the text operators (Java syntax).

Java's ``\\s`` only knows ASCII white space, so every pattern spells white
space out as ``WS``: the characters Python's ``str.isspace`` accepts.
"""

# Unicode white space: tab..CR, the four information separators, NEL and the
# Z categories (space, line and paragraph separators).
WS_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"
WS = f"[{WS_CHARS}]"
NON_WS = f"[^{WS_CHARS}]"

# A word token: a maximal run of Unicode letters, digits and underscore.
TOKEN = r"[\p{L}\p{N}_]+"

# Preformatted blocks of a transcript, lower-case tags only, bodies in order.
PRE_BLOCK = r"(?s)<pre>(.*?)</pre>"

# A whole (stripped) line that is a rule of three or more '_' or '='.
SEPARATOR_LINE = rf"\A{WS}*[_=]{{3,}}{WS}*\z"

# Publisher boilerplate phrases; a line holding any of them is dropped.
BOILERPLATE_PHRASES = (
    "Congressional Record Online",
    "Government Publishing Office",
    "www.gpo.gov",
    "<a href=",
)

# A whole (stripped) line that is a written weekday date such as
# 'Friday, May 3, 2024'. The date itself is not validated.
DATE_LINE = (
    rf"\A{WS}*(?:Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday),{WS}+[\p{{L}}\p{{N}}_]+"
    rf"{WS}+\p{{Nd}}+,{WS}+\p{{Nd}}{{4}}{WS}*\z"
)

# A member's opening 'Mr. NAME. Mr. Speaker,' at a line start. Case-insensitive,
# so every following word of two or more letters is taken for the name. The
# possessive repeat keeps the matcher's stack flat on long texts.
SPEAKER_PREFIX = (
    rf"(?imd)(^|\n){WS}*(?:Ms|Mrs|Mr)\.{WS}*(?:[a-z]{{2,}}(?:{WS}+[a-z]{{2,}})*+"
    rf"|[a-z](?:{WS}+of{WS}+[a-z]+)?)\.?(?:{WS}*Mr\.{WS}*Speaker[,.]?)?{WS}*"
)
SPEAKER_PREFIX_REPLACEMENT = "$1"

# A short title-led clause at a line start, up to and including its end mark.
HONORIFIC_CLAUSE = (
    rf"(?md)(^|\n){WS}*(?:Dr\.|Deputy|Superintendent|His{WS}+valiant|Charles|Ms\.|Mrs\.|Mr\.)"
    rf"{WS}+[A-Z][a-z]+(?:{WS}+of{WS}+[A-Z][a-z]+)?{WS}*[^.?!]{{10,100}}({WS}*[.?!])"
)
HONORIFIC_CLAUSE_REPLACEMENT = "$1$2"

# Three or more line breaks with only white space between them.
BLANK_LINE_RUN = rf"\n{WS}*\n{WS}*\n+"

# Rules and white space at either end of a block.
BLOCK_EDGES = rf"\A[={WS_CHARS}]+|[={WS_CHARS}]+\z"

# The first preformatted block, in any letter case.
FIRST_PRE_BLOCK = r"(?is)<pre>(.*?)</pre>"

# The shortest markup tag on one line.
MARKUP_TAG = r"(?d)<.*?>"

# Any character outside ASCII letters and digits.
NON_ALNUM_CHAR = r"([^A-Za-z0-9])"

# Line ends to normalise: CR LF first, then a lone CR.
LINE_END = r"\r\n?"
