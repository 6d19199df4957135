-- Log-likelihood ratio of neighbouring words that stand together more often than chance.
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
big as (select words[i] as first, words[i + 1] as second from (select words, unnest(range(1, len(words))) as i from toks)),
pairs as (select first, second, count(*) as n from big group by all),
t as (
  select first, second, n, cast(sum(n) over () as double) as total,
         cast(sum(n) over (partition by first) as double) as a, cast(sum(n) over (partition by second) as double) as b
  from pairs
),
cells as (
  select first, second, n, total, a, b,
         unnest([n, a - n, b - n, total - a - b + n]) as seen,
         unnest([a * b, a * (total - b), (total - a) * b, (total - a) * (total - b)]) / total as chance
  from t where n * total > a * b
)
select first, second, n, 2 * sum(case when seen > 0 then seen * ln(seen / chance) else 0 end) as score
from cells group by first, second, n
