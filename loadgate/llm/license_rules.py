"""Signatures of licenses, as regular expressions over the small-case words of a text.

Words are joined by one space and hold letters and digits only, so "Version 2.0" reads
"version 2 0".  "license" also stands for "licence".  A rule is tried only on texts that hold
its keyword.
"""

from __future__ import annotations

# label | name in machine-readable tags | keyword | ways to name the license
NAMES = """
mit | mit | mit licen | (expat )?mit license
mit | mit | expat licen | expat license
mit-0 | mit 0 | no attribution | mit no attribution( license)?
apache-1 | apache 1 [01] | apache | apache (software )?license( version)? 1( [01])?
apache-2 | apache 2 0 | apache | apache (software )?(foundation )?license( version| v)? 2( 0)?
apache-2 | apache 2 0 | apache 2 0 | apache 2 0( license)?
apache | apache | apache | apache (software )?license
gpl-1 | gpl 1 0( only| or later)? | general public | gnu general public license( version| v)? 1( 0)?
gpl-2 | gpl 2 0( only| or later)? | general public | gnu general public license( version| v)? 2( 0)?( or( at your option)?( any)? later( version)?)?
gpl-3 | gpl 3 0( only| or later)? | general public | gnu general public license( version| v)? 3( 0)?( or( at your option)?( any)? later( version)?)?
gpl-2 | gplv2 | gpl | (gnu )?gpl ?v?2( 0)?
gpl-3 | gplv3 | gpl | (gnu )?gpl ?v?3( 0)?
gpl | gpl | general public | gnu general public license
lgpl-2 | lgpl 2 [01]( only| or later)? | public | gnu (lesser|library) general public license( version| v)? 2( [01])?
lgpl-3 | lgpl 3 0( only| or later)? | public | gnu lesser general public license( version| v)? 3( 0)?
lgpl-2 | lgplv2( 1)? | lgpl | (gnu )?lgpl ?v?2( [01])?
lgpl-3 | lgplv3 | lgpl | (gnu )?lgpl ?v?3( 0)?
lgpl | lgpl | general public | gnu (lesser|library) general public license
agpl-3 | agpl 3 0( only| or later)? | affero | (gnu )?affero general public license( version| v)?( 3( 0)?)?
agpl-3 | agplv3 | agpl | (gnu )?agpl ?v?3( 0)?
gfdl-1 | gfdl 1 [123]( only| or later)? | free documentation | (gnu )?free documentation license( version 1 [123])?
mpl-1 | mpl 1 [01] | mozilla public | mozilla public license( version| v)? 1( [01])?
mpl-2 | mpl 2 0 | mozilla public | mozilla public license( version| v)? 2( 0)?
epl-1 | epl 1 0 | eclipse public | eclipse public license( version| v)? 1( 0)?
epl-2 | epl 2 0 | eclipse public | eclipse public license( version| v)? 2( 0)?
edl-1 | edl 1 0 | eclipse distribution | eclipse distribution license( version| v)?( 1( 0)?)?
cddl-1 | cddl 1 [01] | common development | common development and distribution license( version)?( 1( [01])?)?
cpl-1 | cpl 1 0 | common public | common public license( version| v)?( 1( 0)?)?
cpal-1 | cpal 1 0 | common public attribution | common public attribution license( version)?( 1( 0)?)?
ipl-1 | ipl 1 0 | ibm public | ibm public license( version)?( 1( 0)?)?
bsd-0 | 0bsd | bsd | (zero clause|0 clause) bsd( license)?
bsd-2 | bsd 2 clause | bsd | ((2|two) clause|simplified|freebsd) bsd( license)?
bsd-2 | bsd 2 clause | bsd 2 | bsd 2 clause( license)?
bsd-3 | bsd 3 clause | bsd | ((3|three) clause|new|revised|modified) bsd( license)?
bsd-3 | bsd 3 clause | bsd 3 | bsd 3 clause( license)?
bsd-4 | bsd 4 clause | bsd | ((4|four) clause|original) bsd( license)?
bsd | bsd | bsd | bsd (style )?license
isc | isc | isc licen | isc license
zlib | zlib | zlib | zlib( libpng)? license
libpng-2 | libpng 2 0 | libpng | (png reference library|libpng) license( version 2)?
bsl-1 | bsl 1 0 | boost software | boost software license( version)?( 1( 0)?)?
artistic-1 | artistic 1 0 | artistic | artistic license( version)? 1( 0)?
artistic-2 | artistic 2 0 | artistic | artistic license( version)? 2( 0)?
unlicense | unlicense | unlicense | (the )?unlicense
wtfpl-2 | wtfpl | wtfpl | wtfpl( version 2)?
cc0-1 | cc0 1 0 | cc0 | (cc0( 1 0)?|creative commons zero)( universal)?
cc-by-nc-nd | cc by nc nd [1-4] [05] | cc by | cc by nc nd( [1-4] [05])?
cc-by-nc-sa | cc by nc sa [1-4] [05] | cc by | cc by nc sa( [1-4] [05])?
cc-by-nc | cc by nc [1-4] [05] | cc by | cc by nc( [1-4] [05])?
cc-by-nd | cc by nd [1-4] [05] | cc by | cc by nd( [1-4] [05])?
cc-by-sa | cc by sa [1-4] [05] | cc by | cc by sa( [1-4] [05])?
cc-by | cc by [1-4] [05] | cc by | cc by( [1-4] [05])?
cc-by-nc-nd | cc by nc nd | creative commons | creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?( [1-4] [05])?( international)?
cc-by-nc-sa | cc by nc sa | creative commons | creative commons attribution non ?commercial share ?alike( [1-4] [05])?( international)?
cc-by-nc | cc by nc | creative commons | creative commons attribution non ?commercial( [1-4] [05])?( international)?
cc-by-nd | cc by nd | creative commons | creative commons attribution no ?deriv(ative)?s?( works)?( [1-4] [05])?( international)?
cc-by-sa | cc by sa | creative commons | creative commons attribution share ?alike( [1-4] [05])?( international)?
cc-by | cc by | creative commons | creative commons attribution( [1-4] [05])?( international)?
eupl-1 | eupl 1 [012] | european union | european union public license( version| v)?( 1( [012])?)?
cecill-2 | cecill 2 [01] | cecill | cecill( free software)?( license)?( agreement)?( version| v)? 2( [01])?
ms-pl | ms pl | microsoft public | microsoft public license
ms-rl | ms rl | microsoft reciprocal | microsoft reciprocal license
ofl-1 | ofl 1 [01] | open font | (sil )?open font license( version| v)?( 1( [01])?)?
psf-2 | psf 2 0 | python software | python software foundation license( version)?( 2)?
postgresql | postgresql | postgresql | postgresql license
php-3 | php 3 0 1? | php licen | php license( version| v)?( 3( 01?)?)?
zpl-2 | zpl 2 [01] | zope public | zope public license( version)?( 2( [01])?)?
w3c | w3c | w3c | w3c software( notice and)? license
ncsa | ncsa | ncsa | (university of illinois )?ncsa open source license
afl-3 | afl 3 0 | academic free | academic free license( version| v)?( 3( 0)?)?
osl-3 | osl 3 0 | open software | open software license( version| v)?( 3( 0)?)?
apsl-2 | apsl 2 0 | apple public | apple public source license( version)?( 2( 0)?)?
qpl-1 | qpl 1 0 | q public | q public license( version)?( 1( 0)?)?
sleepycat | sleepycat | sleepycat | sleepycat license
openssl | openssl | openssl | openssl license
mulanpsl-2 | mulanpsl 2 0 | mulan | mulan permissive software license( version| v)?( 2)?
blueoak-1 | blueoak 1 0 0 | blue oak | blue oak model license( version)?( 1( 0 0)?)?
odbl-1 | odbl 1 0 | open database | open (data commons open )?database license( version| v)?( 1( 0)?)?
odc-by-1 | odc by 1 0 | open data commons | open data commons attribution license( version| v)?( 1( 0)?)?
pddl-1 | pddl 1 0 | public domain dedication | (open data commons )?public domain dedication and license( version| v)?( 1( 0)?)?
ogl-3 | ogl uk 3 0 | open government | open government license( version| v)?( 3( 0)?)?
free-art-1 | lal 1 [23] | free art | free art license( version)?( 1( [23])?)?
sspl-1 | sspl 1 0 | server side public | server side public license( version| v)?( 1( 0)?)?
busl-1 | busl 1 1 | business source | business source license( version| v)?( 1( 1)?)?
elastic-2 | elastic 2 0 | elastic licen | elastic license( version| v)?( 2( 0)?)?
"""

# label | words of an address at which the license lies
ADDRESSES = """
mit | opensource org licenses? mit
apache-2 | apache org licenses license 2 0
apache-2 | opensource org licenses? apache 2 0
gpl-2 | gnu org licenses (old licenses )?gpl 2 0
gpl-3 | gnu org licenses gpl 3 0
gpl | gnu org licenses gpl
lgpl-2 | gnu org licenses (old licenses )?lgpl 2 [01]
lgpl-3 | gnu org licenses lgpl 3 0
lgpl | gnu org licenses lgpl
agpl-3 | gnu org licenses agpl( 3 0)?
gfdl-1 | gnu org licenses fdl( 1 [123])?
mpl-2 | mozilla org (en us )?mpl 2 0
mpl-1 | mozilla org (en us )?mpl( 1 [01])?
epl-1 | eclipse org (legal|org documents) epl v10
epl-2 | eclipse org (legal|org documents) epl (v20|2 0)
bsl-1 | boost org license 1 0
isc | opensource org licenses? isc
zlib | zlib net zlib license
bsd-2 | opensource org licenses? bsd (license|2 clause)
bsd-3 | opensource org licenses? bsd 3 clause
unlicense | unlicense org
wtfpl-2 | wtfpl net
cc0-1 | creativecommons org publicdomain zero 1 0
public-domain | creativecommons org publicdomain mark 1 0
cc-by-nc-nd | creativecommons org licenses by nc nd [1-4] [05]
cc-by-nc-sa | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc | creativecommons org licenses by nc [1-4] [05]
cc-by-nd | creativecommons org licenses by nd [1-4] [05]
cc-by-sa | creativecommons org licenses by sa [1-4] [05]
cc-by | creativecommons org licenses by [1-4] [05]
ofl-1 | scripts sil org ofl
odbl-1 | opendatacommons org licenses odbl
odc-by-1 | opendatacommons org licenses by
pddl-1 | opendatacommons org licenses pddl
ogl-3 | nationalarchives gov uk doc open government license version 3
"""

# label | keyword | a sentence that only this license or its usual notice holds
SENTENCES = """
mit | free of charge to any person obtaining | permission is hereby granted free of charge to any person obtaining a copy of this software
bsl-1 | accompanying documentation covered by | any person or organization obtaining a copy of the software and accompanying documentation covered by this license
bsd | redistribution and use in source | redistribution and use in source and binary forms with or without modification are permitted
bsd-3 | used to endorse or promote | neither the names? of (\\S+ ){1,20}may be used to endorse or promote products derived from this software
bsd-4 | all advertising materials | all advertising materials mentioning features or use of this software must display
isc | with or without fee | permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted
zlib | altered source versions | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
apache-2 | except in compliance | you may not use this file except in compliance with the license
apache-2 | no charge royalty free irrevocable | perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
gpl | redistribute it and or modify | free software you can redistribute it and or modify it under the terms of the gnu general public license
lgpl | redistribute it and or modify | free software you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public license
agpl-3 | redistribute it and or modify | free software you can redistribute it and or modify it under the terms of the gnu affero general public license
mpl-2 | this source code form | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1 | mozilla public license version 1 | the contents of this file are subject to the mozilla public license version 1 [01]
epl | accompanying materials are made | this program and the accompanying materials are made available under the terms of the eclipse public license
cddl-1 | common development and distribution | the contents of this file are subject to the terms of the common development and distribution license
unlicense | unencumbered software | this is free and unencumbered software released into the public domain
wtfpl-2 | you want to public license | do what the \\S+ you want to public license
cc0-1 | copyright and related or neighboring | waived all copyright and related or neighboring rights
ofl-1 | this font software is licensed | this font software is licensed under the sil open font license
openssl | for use in the openssl toolkit | this product includes software developed by the openssl project for use in the openssl toolkit
php-3 | php software freely available | this product includes php software freely available from
artistic-2 | the standard version of the package | you may distribute verbatim copies of the source form of the standard version of the package
ncsa | deal with the software without | permission is hereby granted free of charge (\\S+ ){1,20}to deal with the software without restriction
postgresql | without a written agreement | without fee and without a written agreement is hereby granted
public-domain | public domain | (placed|released|dedicated|is) (\\S+ )?(in|into|to) the public domain
all-rights-reserved | all rights reserved | all rights reserved
all-rights-reserved | tous droits | tous droits réservés
all-rights-reserved | alle rechte | alle rechte vorbehalten
all-rights-reserved | todos los derechos | todos los derechos reservados
"""

NOTICE = ("(licensed|released|distributed|published|available|provided|offered|governed|covered|used?)"
          "( \\S+){0,3} (under|by)( the)?( terms of)?( the)?( terms of)?( a| an)?")

# How surely a detection of each kind tells the license, and its priority: a detection goes if
# it lies inside one of the same or of a smaller priority.
KINDS = {"phrase": (0, 0.9), "tag": (1, 1.0), "text": (1, 1.0), "address": (1, 0.95),
         "notice": (2, 0.9), "name": (3, 0.6)}


def rules() -> list[tuple[str, str, str, str]]:
    """All rules in order: kind, label, keyword and pattern."""
    lines = lambda table: [line.split(" | ") for line in table.strip().splitlines()]
    names = lines(NAMES)
    found = [("text", *line) for line in lines(SENTENCES)]
    found += [("tag", label, "license identifier", f"spdx license identifier {tag}")
              for label, tag, _, _ in names]
    found += [("address", label, pattern.split(" ")[0], pattern) for label, pattern in lines(ADDRESSES)]
    found += [("notice", label, word, f"{NOTICE} {name}") for label, _, word, name in names]
    found += [("name", label, word, name) for label, _, word, name in names]
    return [(kind, label, keyword, pattern.replace("license", "licen[cs]e"))
            for kind, label, keyword, pattern in found]
