-- Each life member row's section and its cells by header, with missing tokens as null.
WITH markers AS (
    SELECT employer_id, bill_month, source_file, sheet, min(row_no) + 1 AS row_no
    FROM life_sheets WHERE cells[1] = 'Current Premium' GROUP BY ALL
), below AS (
    SELECT line.*, head.cells AS header_cells,
           ['CERT NO.', 'NAME', 'LIFE', 'AD+D', 'LTD', 'V LIFE', 'V AD+D', 'VS LIFE', 'VS AD+D',
            'VC LIFE'] AS headers,
           min(line.row_no) FILTER (line.cells[1] = 'Adjustments')
               OVER (PARTITION BY employer_id, bill_month, source_file, sheet) AS adjustments
    FROM markers
    JOIN life_sheets head USING (employer_id, bill_month, source_file, sheet, row_no)
    JOIN life_sheets line USING (employer_id, bill_month, source_file, sheet)
    WHERE line.row_no > head.row_no
), named AS (
    SELECT employer_id, bill_month, source_file, sheet, row_no,
           if(row_no > adjustments, 'adjustment', 'current') AS section,
           map(headers, [CASE WHEN text NOT IN ($missing_tokens) THEN text END FOR text IN
                         [cells[list_position(header_cells, header)] FOR header IN headers]]) AS cell
    FROM below
    WHERE adjustments IS NULL OR row_no NOT IN (adjustments, adjustments + 1)
)
SELECT * FROM named WHERE cell['CERT NO.'] SIMILAR TO '[0-9]+'
