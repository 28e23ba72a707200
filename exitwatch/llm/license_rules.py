"""Signature rules for licence notices.

Each family below names a licence by a hand-written regex over normalised words
(lower case, single spaces).  Every family is combined with four forms of notice,
which gives an ordered rule list: an SPDX tag, a grant ("licensed under
..."), a licence address, and the bare name followed by "license".  Behind these stand
rules for notices of their own form: the opening or telling clause of standard licence
texts, a "License:" field, and the bare code of the Apache licence.
"""

from __future__ import annotations

#: label, keyword that must occur for the rule to run, name of the licence as a regex.
FAMILIES = (
    ("agpl", "affero", r"(?:gnu )?affero general public"),
    ("agpl", "agpl", r"(?:gnu )?agpl(?:v\d)?"),
    ("lgpl", "lesser", r"(?:gnu )?(?:lesser|library) general public"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?:v\d)?"),
    ("gpl", "general public", r"(?:gnu )?general public"),
    ("gpl", "gpl", r"(?:gnu )?gpl(?:v\d)?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation"),
    ("apache", "apache", r"apache(?: software)?"),
    ("mit", " mit ", r"(?:x11 )?mit(?: expat)?"),
    ("mit-0", "no attribution", r"mit no attribution"),
    ("bsd-2-clause", "2 clause", r"(?:simplified )?(?:bsd 2 clause|2 clause bsd)"),
    ("bsd-3-clause", "3 clause", r"(?:new |modified |revised )?(?:bsd 3 clause|3 clause bsd)"),
    ("bsd-4-clause", "4 clause", r"(?:original )?(?:bsd 4 clause|4 clause bsd)"),
    ("0bsd", "0bsd", r"0bsd|zero clause bsd"),
    ("bsd", "bsd", r"(?:free|open|net)?bsd(?: style)?"),
    ("isc", " isc ", r"isc"),
    ("mpl", "mozilla", r"mozilla public"),
    ("mpl", "mpl", r"mpl"),
    ("epl", "eclipse", r"eclipse public"),
    ("edl", "eclipse", r"eclipse distribution"),
    ("cddl", "common development", r"common development and distribution"),
    ("cpl", "common public", r"common public"),
    ("ipl", "ibm", r"ibm public"),
    ("eupl", "european union", r"european union public"),
    ("eupl", "eupl", r"eupl"),
    ("artistic", "artistic", r"(?:clarified )?artistic"),
    ("boost", "boost", r"boost software"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("libpng", "libpng", r"libpng"),
    ("openssl", "openssl", r"openssl"),
    ("python", "python", r"python(?: software foundation)?"),
    ("php", " php ", r"php"),
    ("ruby", "ruby", r"ruby"),
    ("postgresql", "postgresql", r"postgresql"),
    ("ofl", "open font", r"(?:sil )?open font"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("cc0", "cc0", r"cc0|creative commons zero"),
    ("cc0", "zero", r"creative commons zero"),
    ("cc-by-nc-nd", "nc nd", r"(?:cc|creative commons) by nc nd"),
    ("cc-by-nc-sa", "nc sa", r"(?:cc|creative commons) by nc sa"),
    ("cc-by-nc", "by nc", r"(?:cc|creative commons) by nc"),
    ("cc-by-nd", "by nd", r"(?:cc|creative commons) by nd"),
    ("cc-by-sa", "by sa", r"(?:cc|creative commons) by sa"),
    ("cc-by-nc-nd", "noderiv", r"creative commons attribution non ?commercial no ?deriv\w*(?: works)?"),
    ("cc-by-nc-sa", "commercial share", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "attribution non", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "attribution no", r"creative commons attribution no ?deriv\w*(?: works)?"),
    ("cc-by-sa", "share", r"creative commons attribution share ?alike"),
    ("cc-by", "cc by", r"cc by"),
    ("cc-by", "attribution", r"creative commons attribution"),
    ("odbl", "open database", r"open database"),
    ("odc-by", "open data commons", r"open data commons attribution"),
    ("pddl", "public domain dedication", r"public domain dedication and"),
    ("ogl", "open government", r"open government"),
    ("cdla-permissive", "community data", r"community data license agreement permissive|cdla permissive"),
    ("cdla-sharing", "community data", r"community data license agreement sharing|cdla sharing"),
    ("openrail", "rail", r"(?:creativeml |bigscience |bigcode )?open ?rail\w*(?: m)?"),
    ("bsl", "business source", r"business source"),
    ("sspl", "server side", r"server side public"),
    ("elastic", "elastic", r"elastic"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)?"),
    ("afl", "academic free", r"academic free"),
    ("osl", "open software", r"open software"),
    ("qpl", "q public", r"q public"),
    ("latex", "latex", r"latex project public"),
    ("mulan", "mulan", r"mulan (?:permissive software|psl)"),
    ("ms-pl", "microsoft public", r"microsoft public"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal"),
    ("apsl", "apple", r"apple public source"),
    ("sleepycat", "sleepycat", r"sleepycat"),
    ("beerware", "beer", r"beer ?ware"),
    ("vim", " vim ", r"vim"),
    ("curl", "curl", r"curl"),
    ("w3c", "w3c", r"w3c(?: software)?(?: notice and)?"),
)

_VERSION = r"(?: (?:version|v) ?\d+(?: \d+)?| \d+ \d+)?"

#: Words that a grant by another verb than "licensed" needs, as "published by MIT" alone grants nothing.
_GRANT = (r"(?:licen[sc]ed(?: to you)? (?:under|by|with)"
          r"|(?:released|distributed|available|published|provided|offered|covered)(?: to you)?"
          r" (?:under|(?:by|with)(?=(?: [^ ]+){0,12} licen[sc])))")

#: form, weight of evidence, words that every notice of the form holds, regex with the
#: licence's name filled in.  Earlier forms win.
FORMS = (
    ("tag", 1.0, "spdx license identifier", r" spdx license identifier (?:{name})(?: license)?" + _VERSION),
    ("grant", 0.95, _GRANT, " " + _GRANT + r"(?: the)?(?: terms of)?(?: the| an| a)? (?:{name})"
                    r"(?: (?:public )?licen[sc]e)?" + _VERSION),
    ("address", 0.9, "org(?: [^ ]+)? licen[sc]es", r" (?:www )?(?:apache|gnu|opensource|creativecommons|mozilla|eclipse) org"
                     r"(?: \w+)? licen[sc]es (?:{name})" + _VERSION),
    ("name", 0.7, "licen[sc]e|cc0|cc by|creative commons", r" (?:{name}){suffix}" + _VERSION),
)


#: What stands before "license" in running text, so that no field begins there.
_RUNNING = ("public", "software", "mit", "bsd", "isc", "apache", "this", "that", "the", "a", "your", "driver", "drivers",
            "s", "of", "under", "and", "or")
_FIELD = f"(?<! (?:{'|'.join(_RUNNING)})) licen[sc]e "
_MAY_USE = " permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"

#: label, keyword, weight of evidence, regex; at most 24 words long.
NOTICES = (
    ("mit", "associated documentation files", 1.0,
     " permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
     " documentation files"),
    ("bsd-3-clause", "endorse or promote", 1.0,
     " (?:contributors may|name of the author may not) be used to endorse or promote products derived from this software"
     " without specific prior written permission"),
    ("bsd", "binary forms", 0.9,
     " redistribution and use in source and binary forms with or without modification are permitted provided that the"
     " following conditions are met"),
    ("isc", "with or without fee", 1.0, _MAY_USE + " provided that"),
    ("0bsd", "with or without fee", 1.0, _MAY_USE + " the software is provided as is"),
    ("mit", "e mit ", 0.8, _FIELD + "mit"),
    ("isc", "e isc ", 0.8, _FIELD + "isc"),
    ("bsd-2-clause", "e bsd 2", 0.8, _FIELD + "bsd 2 clause"),
    ("bsd-3-clause", "e bsd 3", 0.8, _FIELD + "bsd 3 clause"),
    ("bsd", "e bsd ", 0.8, _FIELD + "bsd"),
    ("mpl", "e mpl ", 0.8, _FIELD + r"mpl(?: \d \d)?"),
    ("agpl", "e agpl", 0.8, _FIELD + r"agpl(?:v?\d| \d \d)?"),
    ("lgpl", "e lgpl", 0.8, _FIELD + r"lgpl(?:v?\d| \d \d)?"),
    ("gpl", "e gpl", 0.8, _FIELD + r"gpl(?:v?\d| \d \d)?"),
    ("apache", "apache 2 0", 0.6, r" apache 2 0(?! (?:\d+|web|http|httpd|server) )"),
)


def marks() -> str:
    """Regex for words that every notice holds, whatever its form."""
    own = {keyword for _, keyword, _, pattern in NOTICES if not pattern.startswith(_FIELD)}
    return "|".join([*(words for _, _, words, _ in FORMS), *sorted(own)])


def rules() -> list[tuple[str, str, float, int, str]]:
    """All rules in order: keyword, label, weight, priority (0 first), regex.

    A bare name needs the word "license" behind it, except where nothing else has
    that name (the Creative Commons codes).
    """
    def suffix(label: str) -> str:
        return "(?: licen[sc]e)?" if label.startswith("cc") else "(?: licen[sc]e)"

    named = [(keyword, label, weight, form * len(FAMILIES) + family,
              pattern.replace("{name}", name).replace("{suffix}", suffix(label)) + "(?= )")
             for form, (_, weight, _, pattern) in enumerate(FORMS)
             for family, (label, keyword, name) in enumerate(FAMILIES)]
    return named + [(keyword, label, weight, len(named) + i, pattern + "(?= )")
                    for i, (label, keyword, weight, pattern) in enumerate(NOTICES)]
