WITH h AS (SELECT DISTINCT * FROM gene_hits)
SELECT h.sample, h.contig_id, h.start, h.stop, trim(h.gene_symbol) AS symbol, h.element_type, c.gene_family,
       coalesce(c.product_name, 'Description not found') AS product_name
FROM h LEFT JOIN gene_catalog c ON trim(h.gene_symbol) = coalesce(c.allele, c.gene_family)
