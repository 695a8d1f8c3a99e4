-- Deck letter, ticket prefix, name length and cabin presence.
SELECT passenger_id,
  CASE WHEN cabin IS NULL THEN 'X' ELSE substr(cabin, 1, 1) END AS deck,
  CASE WHEN regexp_full_match(ticket, '[0-9]+') THEN 'X'
       ELSE split_part(regexp_replace(replace(replace(ticket, '.', ''), '/', ''), '^\s+|\s+$', '', 'g'), ' ', 1) END AS ticket_prefix,
  length(name) AS name_length,
  (cabin IS NOT NULL)::INT AS has_cabin
FROM passengers
