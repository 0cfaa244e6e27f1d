-- Every street line of any input with its cleaned form, the rewrites applied one by one.
WITH lines AS (
    SELECT recipient_address_line_1 AS line FROM contract_actions
    UNION SELECT street FROM address_points
    UNION SELECT recipient_address_line_1 FROM address_list
), rewrites AS (
    SELECT [
        ['(?s)[\t-\r ]+(STE|SUITE|UNIT|APT|APARTMENT|BLDG|BLDNG)\b.*', ''],
        ['\bSTREET\b', 'ST'], ['\bAVENUE\b', 'AVE'], ['\bHIGHWAY\b', 'HWY'], ['\bROAD\b', 'RD'],
        ['\bPLACE\b', 'PL'], ['\bBOULEVARD\b', 'BLVD'], ['\bDRIVE\b', 'DR'], ['\bLANE\b', 'LN'],
        ['\bCIRCLE\b', 'CIR'],
        ['(?s)[\t-\r ]*#.*', ''],
        ['\bNORTH\b', 'N'], ['\bSOUTH\b', 'S'], ['\bEAST\b', 'E'], ['\bWEST\b', 'W']
    ] AS rules
)
SELECT line, list_reduce(
    [[translate(upper(trim(line, ' ' || chr(160))), ',.', '')]] || (SELECT rules FROM rewrites),
    lambda text, rule: [regexp_replace(text[1], rule[1], rule[2])])[1] AS cleaned
FROM lines
