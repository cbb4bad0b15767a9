"""Fixed vocabularies of the hotel feeds: spellings to canonical values, outlets to hotels,
items to categories, exchange rates and the date shapes of POS exports.

These values decide results and must stay exactly as listed.
"""

from starmart.functions.text import invert_vocabulary

# Booking status: canonical status -> lower-cased, trimmed spellings. Anything else is Unknown.
BOOKING_STATUS = invert_vocabulary(
    {
        "Confirmed": ["confirmed", "confirm"],
        "Checked In": ["checkedin", "checked_in", "checked in", "checked-in"],
        "Checked Out": ["checkedout", "checked_out", "checked out", "completed"],
        "Cancelled": ["canceled", "cancelled", "cancel", "cnx"],
        "No Show": ["no_show", "no show", "noshow", "no-show"],
    }
)
UNKNOWN_STATUS = "Unknown"

# Statuses meaning the guest actually stayed.
STAYED_STATUSES = ("Checked In", "Checked Out")

# Statuses of bookings that bring no revenue.
LOST_STATUSES = ("Cancelled", "No Show")

# POS item: canonical name -> lower-cased, trimmed aliases and typos. Others are title-cased.
ITEM_ALIASES = invert_vocabulary(
    {
        "Nasi Goreng": ["nasi goreng spesial", "nasi_goreng", "nasi goreng"],
        "Cocktail": ["coctail", "cocktail"],
        "Coffee": ["coffee", "coffee (hot)", "kopi"],
    }
)

# Payment method: canonical name -> lower-cased, trimmed spellings. Others are title-cased.
PAYMENT_METHODS = invert_vocabulary(
    {
        "Cash": ["cash"],
        "Credit Card": ["credit card", "cc"],
        "Dana": ["dana"],
        "GoPay": ["gopay"],
        "OVO": ["ovo"],
    }
)

# Outlet (trimmed, exact case) -> hotel.
OUTLET_HOTEL = invert_vocabulary(
    {
        "The Layar Seminyak": ["The Layar - Pool Bar", "The Layar - Main Bar", "The Layar - Restaurant"],
        "Katamama Resort": ["Katamama Dining", "Katamama Lobby Bar"],
        "Alaya Ubud": ["Alaya Cafe", "Alaya Sky Bar"],
        "Bisma Eight": ["Bisma Restaurant", "Bisma Rooftop"],
        "The Mulia Nusa Dua": ["Mulia Gelato", "Mulia Soleil", "Mulia Lounge"],
        "Komaneka Bisma": ["Komaneka Kitchen", "Komaneka Tea Lounge"],
    }
)

# Cleaned item name -> category.
ITEM_CATEGORY = invert_vocabulary(
    {
        "Food": ["Club Sandwich", "Beef Burger", "Caesar Salad", "Pasta Carbonara", "Nasi Goreng"],
        "Beverage": ["Smoothie", "Fresh Juice", "Cocktail", "Coffee", "Sparkling Water", "Bintang Beer"],
        "Dessert": ["Ice Cream", "Tiramisu", "Chocolate Lava Cake"],
    }
)

# Fixed rate to IDR per currency code; any other code (or NULL) counts as IDR, rate 1.
FX_TO_IDR = {"USD": 15800.0, "SGD": 11700.0, "AUD": 10200.0}

# POS date shapes, in the order they are tried: (regex on the trimmed text, Spark pattern).
POS_DATE_SHAPES = [
    (r"^\d{4}-\d{2}-\d{2}\z", "yyyy-MM-dd"),
    (r"^\d{8}\z", "yyyyMMdd"),
    (r"^\d{2} [A-Za-z]{3} \d{4}\z", "dd MMM yyyy"),
    (r"^\d{2}/\d{2}/\d{4}\z", "dd/MM/yyyy"),
    (r"^\d{2}-\d{2}-\d{4}\z", "MM-dd-yyyy"),
]

# Names of the same shapes, for profiling.
POS_DATE_SHAPE_NAMES = ["iso", "compact", "month_name", "slash", "dash"]

# Fallback members of the mart.
GUEST_ID = "GUEST"
UNKNOWN_MEMBER = "Unknown"
DEFAULT_TIER = "Bronze"
DEFAULT_CATEGORY = "Other"
DEFAULT_PAYMENT = "Unknown"
HOTEL_LOCATION = "Bali"
HOTEL_COUNTRY = "Indonesia"

# Calendar covered by dim_date.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2024-12-31"
