-- 50 most frequent words and trigrams.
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
  select line_id, unnest(string_split_regex(clean, '\.|!|\?')) as sentence,
         cast(unnest(range(len(string_split_regex(clean, '\.|!|\?')))) as integer) as pos
  from clean
),
sents as (select line_id, pos, sentence from pieces where sentence not in ('', ' ')),
toks as (select line_id, pos, sentence, list_filter(string_split_regex(lower(sentence), '\s'), lambda t: t <> '') as words from sents),
wc as (select w as term, count(*) as n from (select unnest(words) as w from toks) group by w),
tc as (select g as term, count(*) as n from (select unnest(case when len(words) >= 3 then list_transform(range(len(words) - 2), lambda i: array_to_string(words[i + 1:i + 3], ' ')) else [] end) as g from toks) group by g),
r as (
  select 'word' as kind, cast(row_number() over (order by n desc, term) as integer) as rank, term, n from wc
  union all
  select 'trigram', cast(row_number() over (order by n desc, term) as integer), term, n from tc
)
select kind, rank, term, n from r where rank <= 50
