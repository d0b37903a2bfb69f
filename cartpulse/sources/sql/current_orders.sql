-- uses: order_versions
SELECT * FROM order_versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
