-- Word lengths of every trigram occurrence and the gap label.
with clean as (
  select line_id,
    regexp_replace(lower(
      regexp_replace(
        regexp_replace(
          regexp_replace(
            regexp_replace(
              translate(
                replace(replace(
                  regexp_replace(regexp_replace(regexp_replace(value, 'Mr. ', 'Mr ', 'g'), 'Ms. ', 'Ms ', 'g'), 'Mrs. ', 'Mrs ', 'g'),
                  '''s', ''), '`s', ''),
                ':;"''/,_-—`“”', '            '),
              ' +', ' ', 'g'),
            '(\.|!|\?) ', '\1', 'g'),
          '^\s', ''),
        '~[A-Za-z\.\?! ]', '', 'g')),
      'chapter \d+', '', 'g') as clean
  from book_lines
),
pieces as (
  select line_id, unnest(string_split_regex(clean, '\.|!|\?')) as piece,
         cast(unnest(range(len(string_split_regex(clean, '\.|!|\?')))) as integer) as pos
  from clean
),
w as (select line_id, pos, list_filter(string_split_regex(lower(piece), '\s'), lambda t: t <> '') as w from pieces),
t as (select line_id, pos, w, unnest(range(len(w) - 2)) as i from w where len(w) >= 3),
l as (select line_id, pos, cast(i as integer) as i, cast(length(w[i + 1]) as integer) as len1,
             cast(length(w[i + 2]) as integer) as len2, cast(length(w[i + 3]) as integer) as len3 from t)
select line_id, pos, i, len1, len2, len3,
       case when abs(len2 - len1) > 2 and abs(len3 - len2) > 2 then 1 else 0 end as label
from l
