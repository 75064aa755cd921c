WITH RECURSIVE ties AS (
    SELECT DISTINCT a.lot_no, b.lot_no AS tied_to
    FROM {lot_links} a JOIN {lot_links} b USING (kind, doc_no)
    WHERE (kind <> 'freight' OR a.customs_no = b.customs_no) AND a.lot_no <> b.lot_no
), reach (lot_no, member) AS (
    SELECT DISTINCT lot_no, lot_no FROM {lot_links} WHERE lot_no IS NOT NULL
    UNION
    SELECT reach.lot_no, tied_to FROM reach JOIN ties ON ties.lot_no = member
)
SELECT lot_no, min(member) AS group_lot, count(*) AS group_size FROM reach GROUP BY lot_no
