-- Sentence pieces of clean lines.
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
toks as (select line_id, pos, sentence, list_filter(string_split_regex(lower(sentence), '\s'), lambda t: t <> '') as words from sents)
select line_id, pos, sentence from sents
