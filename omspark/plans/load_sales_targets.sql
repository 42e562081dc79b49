SELECT storeid, salestarget FROM salestargets
