-- Persian words folded, stop words dropped, joined by single spaces.
select snapshot, code, array_to_string(list_filter(list_transform(regexp_extract_all(replace(title, chr(8204), ' '), '[\pL\pM\p{Nd}]+'), lambda w: translate(lower(w), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩آأإىةیےکۀہـًٌٍَُِّْٔ', '01234567890123456789ااايهييكهه')), lambda w: w <> '' and not list_contains(['و', 'در', 'به', 'از', 'كه', 'اين', 'را', 'با', 'است', 'براي', 'ان', 'يك', 'تا', 'بر', 'هم'], w)), ' ') as title, array_to_string(list_filter(list_transform(regexp_extract_all(replace(text, chr(8204), ' '), '[\pL\pM\p{Nd}]+'), lambda w: translate(lower(w), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩آأإىةیےکۀہـًٌٍَُِّْٔ', '01234567890123456789ااايهييكهه')), lambda w: w <> '' and not list_contains(['و', 'در', 'به', 'از', 'كه', 'اين', 'را', 'با', 'است', 'براي', 'ان', 'يك', 'تا', 'بر', 'هم'], w)), ' ') as text, array_to_string(list_filter(list_transform(regexp_extract_all(replace(summary, chr(8204), ' '), '[\pL\pM\p{Nd}]+'), lambda w: translate(lower(w), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩آأإىةیےکۀہـًٌٍَُِّْٔ', '01234567890123456789ااايهييكهه')), lambda w: w <> '' and not list_contains(['و', 'در', 'به', 'از', 'كه', 'اين', 'را', 'با', 'است', 'براي', 'ان', 'يك', 'تا', 'بر', 'هم'], w)), ' ') as summary
from article_rows
