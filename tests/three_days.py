"""A synthetic three-day feed, small enough to compute its index by hand."""

QUOTE_HEADER = "product_id,category_id,name,price,change_date\n"

FEED_FILES = {
    "categories.csv": """\
category,category_id,hierarchy,weight,price,parent
食品,1101000000,1,0.6,null,null
电子,1102000000,1,0.4,NULL,
粮油,1101010000,2,0.6,null,1101000000
通信,1102010000,2,0.4,null,1102000000
大米,1101010001,3,0.4,12.5,1101010000
食用油,1101010002,3,0.2,50,1101010000
手机,1102010001,3,0.4,750,1102010000
""",
    "products.csv": """\
product_id,category_id,name,weight,price,change_count
1,1101010001,大米甲,0.75,9,2
2,1101010001,大米乙,0.25,20,
3,1101010002,花生油,1.0,50,1
4,1102010001,手机甲,0.5,1000,0
5,1102010001,手机乙,0.5,500,0
6,1102010001,无价商品,0.1,null,0
7,1199010001,无类目商品,1.0,5,0
""",
    "daily_price/daily_prices_20250517.csv": f"""{QUOTE_HEADER}\
1,1101010001,,5,2025-05-17
1,1101010001,大米甲,20,2025-05-17
2,1101010001,大米乙,20,2025-05-01
3,1101010002,花生油,50,2025-05-17
3,1101010002,花生油,0,2025-05-17
4,1102010001,手机甲,1000,2025-05-17
4,1102010001,手机甲,-1,2025-05-17
,1102010001,无编号,99,2025-05-17
5,1102010001,手机乙,NULL,2025-05-17
7,1199010001,无类目商品,5,2025-05-17
""",
    "daily_price/daily_prices_20250518.csv": f"""{QUOTE_HEADER}\
1,1101010001,大米甲,11,2025-05-18
2,1101010001,大米乙,20,2025-05-18
3,1102010001,花生油,60,2025-05-18
4,1102010001,手机甲,900,2025-05-18
5,1102010001,手机乙,500,2025-05-18
7,1199010001,无类目商品,50,2025-05-18
""",
    "daily_price/daily_prices_20250519.csv": f"""{QUOTE_HEADER}\
1,1101010001,大米甲,12,2025-05-19
2,1101010001,大米乙,NaN,2025-05-19
3,1101010002,花生油,45,2025-05-19
4,1102010001,手机甲,1000,2025-05-19
5,1102010001,手机乙,550,2025-05-19
""",
}

PUBLISHED_INDEX_CSV = """\
dt,index_level,category_name,index_type,index_value
2025-05-17,总指数,__ALL__,laspeyres,100.0
2025-05-17,类目指数,电子,laspeyres,100.0
2025-05-17,类目指数,食品,laspeyres,100.0
2025-05-18,总指数,__ALL__,laspeyres,106.25
2025-05-18,类目指数,电子,laspeyres,90.0
2025-05-18,类目指数,食品,laspeyres,111.6667
2025-05-19,总指数,__ALL__,laspeyres,105.7143
2025-05-19,类目指数,电子,laspeyres,100.0
2025-05-19,类目指数,食品,laspeyres,108.0
"""
