-- Category attributes for every part master row.
SELECT p.PART_NUMBER, p.PART_DESCRIPTION, p.PCAT_CODE, c.PCAT_DESC, c.PCAT_MINOR_TACT_SEGMENT,
       c.PCAT_MAJOR_TACT_SEGMENT, c.PCAT_PRODUCT_GROUP
FROM part_master p LEFT JOIN part_category c ON upper(trim(p.PCAT_CODE)) = c.PCAT_CODE
