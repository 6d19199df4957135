-- Ordered English clean-up of every line.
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
)
select line_id, clean from clean
