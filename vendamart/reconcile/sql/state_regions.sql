-- The 27 state codes of Brazil with their macro-regions.
SELECT region, unnest(string_split(states, ' ')) AS state
FROM (VALUES
    ('Sudeste', 'SP RJ MG ES'),
    ('Sul', 'PR SC RS'),
    ('Nordeste', 'BA PE CE PB RN SE AL MA PI'),
    ('Centro-Oeste', 'GO MT MS DF'),
    ('Norte', 'AC AP AM PA RO RR TO')
) AS regions (region, states)
